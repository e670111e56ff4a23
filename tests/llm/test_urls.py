"""URL parts, rules, word splitting and verdicts on made-up URLs."""

from __future__ import annotations

import random
from itertools import combinations

from entrisk.llm import urls as m


def test_names_are_split_into_words():
    splitter = m.Splitter({"free": 0.01, "casino": 0.001, "bets": 0.001, "on": 0.02, "line": 0.01, "online": 0.01})
    assert splitter.split("freecasinobetsonline") == ["free", "casino", "bets", "online"]
    assert splitter.split("zzqqfree")[-1] == "free" and splitter.split("") == []


def test_verdicts(spark):
    text = "<p>free cheap garden river news bets casino win stories today</p>"
    rows = [(i, f"http://{h}.example.net/en/{i}", text) for i, h in enumerate(["rivernews", "gardenstories", "today-news", "freecasino", "casinowin", "cheapbets"] * 30)]
    odd = {
        900: ("HTTPS://WWW.Example.ORG/es/a?b#c", "www.example.org", "/es/a", "example.org/es/", "block"),
        901: ("x://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
        902: ("x://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        903: ("x://a.com/fr/://b", "a.com", "/fr/://b", "com/fr/", "allow"),
        904: ("x://org?q", "org", "", None, "allow"),
        905: (None, "", "", None, "allow"),
        906: ("mailto:me", "", "", None, "allow"),
        907: ("x://new.freebets.net/", "new.freebets.net", "/", None, "block"),
    }
    rows += [(i, x[0], None) for i, x in odd.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", m.F.lit(0))
    got = {r.page_id: r for r in m.judge_urls(table).collect()}
    assert {i: tuple(got[i])[1:5] for i in odd} == {i: x[1:] for i, x in odd.items()}
    assert all((got[i].verdict == "block") == (i % 6 > 2) for i in range(180))
    assert m.judge_urls(table.limit(0)).count() == 0


def test_splits_equal_trying_all():
    pick = random.Random(6)
    splitter = m.Splitter({"".join(pick.choices("ab", k=pick.randrange(1, 4))): pick.random() / 100 for _ in range(9)})
    cost = lambda words: sum(splitter.costs.get(w, splitter.unknown(len(w))) for w in words)
    for _ in range(60):
        name = "".join(pick.choices("ab", k=pick.randrange(1, 9)))
        cuts = [[0, *inner, len(name)] for k in range(len(name)) for inner in combinations(range(1, len(name)), k)]
        every = [[name[a:b] for a, b in zip(cut, cut[1:])] for cut in cuts]
        assert abs(cost(splitter.split(name)) - min(map(cost, every))) < 1e-9


def test_hosts_with_texts_of_the_unwanted_kind_are_blocked(spark):
    pick = random.Random(7)
    kinds = {"bad": "wager payout odds stake bonus chips dealer spins".split(), "good": "garden river cooking school travel music paint forest".split()}
    text = lambda kind: "<p>" + " ".join(pick.choices(kinds[kind] + ["the", "and", "with"], k=200)) + "</p>"
    hosts = [(f"casino{i}x", "bad") for i in range(12)] + [("luckyplace", "bad"), ("goldenwheel", "bad")] + [(f"{w}{v}", "good") for w in kinds["good"] for v in kinds["good"]]
    rows = [(n, f"https://{host}.net/a/{k}", text(kind), kind) for n, (host, kind, k) in enumerate((h, kind, k) for h, kind in hosts for k in range(5))]
    got = {r.page_id: r.verdict for r in m.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, kind string")).collect()}
    assert all((got[n] == "block") == (kind == "bad") for n, _, _, kind in rows)
