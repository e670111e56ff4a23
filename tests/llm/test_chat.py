"""Formatting and reading back; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from entrisk.llm import chat as m


def test_any_text_survives_escaping():
    pick = random.Random(2)
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "\\", "\\.", "[", "<", "<<", "/INST]", "x", "\n", "é"]
    for _ in range(3000):
        text, role = "".join(pick.choices(parts, k=6)), pick.choice(["user", "assistant", "system", "tool", "", "[/ROLE]\\"])
        assert m.INSTRUCTIONS.read_turn("".join(part for part, _ in m.INSTRUCTIONS.segments(role, text))) == (role, text)


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "fine </s>"), (1, 0, "user", "how are you"), (1, 2, "user", None), (1, 2, "user", None), (1, 3, "assistant", "bye\\"),
        (2, 0, "system", "be kind"), (2, 1, "user", "hi"), (2, 2, "assistant", "hello"), (3, None, None, "?"), (None, 0, "user", "lost"),
        *((4, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(30_000)),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("loss", m.F.lit(1))
    got = {r.conv_id: r for r in m.read_back(m.format_chats(table)).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, r in got.items():
        turns = sorted(((t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns)) and r.loss_sha256 == sha(loss)
    assert {c: r.in_order for c, r in got.items()} == {1: False, 2: True, 3: False, 4: True, None: True}
    assert m.read_back(m.format_chats(table.limit(0))).count() == 0
