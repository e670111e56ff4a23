"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from entrisk.llm import byte_bpe as m

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def both():
    tokens = m.read_ranks(m.rank_file())
    ranks = {token: i for i, token in enumerate(tokens)}
    return m.ByteBpe(tokens), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _same(both, text):
    ids = both[0].encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == both[1].encode_ordinary(text), repr(text[:50])
    assert both[0].decode(ids) == text.encode()


def test_ids_equal_the_reference_library(both):
    pick = random.Random(3)
    alphabet = "aab  \n\t\r\x1c\x85  'stEé日本ß١²!?-_<|endoftext|>́👍🏽\x00‍"
    for text in ["", " ", "it's we'll  \n x", "ab" * 5000, "x" * 20_001, *("".join(pick.choices(alphabet, k=80)) for _ in range(2000))]:
        _same(both, text)


def test_every_character_is_cut_alike(both):
    for at in range(0, 0x110000, 64):
        if not 0xD800 <= at < 0xE000:
            _same(both, "".join(f"a{chr(c)}1" for c in range(at, at + 64)))


def test_documents_with_odd_rows(spark, both):
    rows = [(1, "Hello  world", 5), (1, "Hello  world", 5), (2, None, 5), (None, "", 5), (3, "ünï\n" * 30_000, 5)]
    got = m.token_digests(spark.createDataFrame(rows, "doc_id long, text string, ids int"), m.rank_file()).collect()
    sha = lambda x: hashlib.sha256(x).hexdigest()
    expected = []
    for doc, text, _ in rows:
        ids = np.array(both[1].encode_ordinary(text or ""), "<u4")
        expected.append((doc, len(ids), sha(ids.tobytes()), sha((text or "").encode())))
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert m.token_digests(spark.createDataFrame([], "doc_id long, text string"), m.rank_file()).count() == 0
