"""Allows or blocks URLs: by rules first, else by the words in their host and path.

Host names are often words run together. A unigram model of the words that the
pages themselves use, and a Viterbi search, split them. A multinomial naive
Bayes model over the words of host and path then judges the URL. It learns from
all URLs. A host that holds a word of a given list is a first guess of an
unwanted one. Where the texts behind such hosts clearly differ from others, all
hosts with texts of that kind count as unwanted too, whatever their names.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.sources.checkpoint import stored

#: Host and path prefixes with their verdicts; of those that fit, the longest wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Words that mark a host as unwanted.
UNWANTED = (
    "adult ads adserver adware banner bets betting bingo casino cialis clickbait cracked escort gambling hentai jackpot keygen lottery malware "
    "mlm nude payday phishing pills poker porn roulette scam sex slots spam sportsbook tracker viagra warez webcam xxx"
).split()
#: Words of texts, and words of URLs, share so many counters by their hash.
TEXT_BUCKETS, URL_BUCKETS = 2**18, 2**20
#: Words that are added to each host's text as evidence of neither kind, so that short texts decide little.
NEUTRAL_WORDS = 50
#: Unwanted hosts, at least, whose texts can tell of others.
LEAST_HOSTS = 10
LONGEST_WORD = 24
WORDS = re.compile("[a-z]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; and the path after it."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path the URL's starts with; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def text_words(source: str) -> Column:
    """The words of an html column's text."""
    text = F.regexp_replace(F.lower(source), r"(?s)<(script|style).*?</\1>|<[^>]*>", " ")
    return F.regexp_extract_all(text, F.lit(f"[a-z]{{2,{LONGEST_WORD}}}"), F.lit(0))


def word_shares(pages: DataFrame) -> dict[str, float]:
    """Share in the text of all pages of each word that stands within some ``host``, and of every unwanted word."""
    parts = pages.select(F.explode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("part")).distinct()
    stretches = f"transform(sequence(1, length(part)), s -> transform(sequence(1, {LONGEST_WORD}), n -> substring(part, s, n)))"
    inside = parts.select(F.explode(F.flatten(F.expr(stretches))).alias("word")).distinct()
    counts = stored(pages.select(F.explode(text_words("html")).alias("word")).groupBy("word").count(), "page-words")
    total = counts.agg(F.sum("count")).first()[0] or 1
    found = {r["word"]: r["count"] / total for r in counts.join(inside, "word", "left_semi").collect()}
    return found | {word: max(found.get(word, 0), 1e-4) for word in UNWANTED}


class Splitter:
    """Splits names into the words that are likeliest together."""

    def __init__(self, shares: dict[str, float]):
        self.costs = {word: min(-math.log(share), self.unknown(len(word))) for word, share in shares.items()}
        self.known: dict[str, list[str]] = {}

    @staticmethod
    def unknown(letters: int) -> float:
        """The cost of a word that no text holds; known ones of its length never cost more."""
        return 14 + 2.5 * letters

    def split(self, name: str) -> list[str]:
        if name not in self.known:
            best: list[tuple[float, int]] = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                best.append(min(
                    (best[start][0] + self.costs.get(name[start:end], self.unknown(end - start)), start)
                    for start in range(max(0, end - LONGEST_WORD), end)
                ))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1] : end])
                end = best[end][1]
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[name] = words[::-1]
        return self.known[name]

    def tokens(self, host: str, path: str) -> list[str]:
        """``h:`` and the words of each part of the host, ``p:`` and those of the path."""
        return [f"h:{w}" for part in WORDS.findall(host) for w in self.split(part)] + [f"p:{w}" for w in WORDS.findall(path.lower())]


def count_words(rows: DataFrame, words: Column | str, buckets: int, parts: int = 1) -> np.ndarray:
    """How many of the words in an array column are unwanted and wanted, by ``part``, kind and bucket.

    ``rows`` says by ``bad`` (0 or 1) which of them are unwanted, and by ``part`` where they count.
    """
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket")
    found = rows.select("part", "bad", F.explode(words).alias("word")).groupBy("part", bucket).agg(F.sum("bad").alias("bad"), F.count("*").alias("all"))
    counts = np.zeros((parts, 2, buckets))
    for part, bucket, bad, every in found.collect():
        counts[part, :, bucket] = bad, every - bad
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Naive Bayes log ratios, unwanted to wanted, by bucket; 0 for buckets without words."""
    seen = counts.sum(0) > 0
    ratios = np.log(counts + 1) - np.log(counts.sum(1, keepdims=True) + max(seen.sum(), 1))
    return np.where(seen, ratios[0] - ratios[1], 0.0)


def like_unwanted(pages: DataFrame) -> DataFrame:
    """``host`` of all whose texts are like those of the hosts that ``bad`` marks; none if the two kinds do not clearly differ.

    Each half of the hosts is scored by what the other half teaches, so no host is like itself.
    """
    pages = pages.withColumn("part", F.pmod(F.xxhash64("host"), F.lit(2)).cast("int"))
    counts = count_words(pages, text_words("html"), TEXT_BUCKETS, 2)
    learnt = [pd.DataFrame({"part": part, "bucket": np.arange(TEXT_BUCKETS), "weight": log_ratios(counts[1 - part])}) for part in (0, 1)]
    table = pages.sparkSession.createDataFrame(pd.concat(learnt).query("weight != 0"), "part int, bucket int, weight double")
    words = pages.select("host", "bad", "part", F.explode(text_words("html")).alias("word"))
    weighed = words.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(TEXT_BUCKETS)).cast("int")).join(F.broadcast(table), ["part", "bucket"])
    hosts = weighed.groupBy("host").agg(F.max("bad").alias("bad"), (F.sum("weight") / (F.count("*") + NEUTRAL_WORDS)).alias("score"))
    hosts = stored(hosts.where("host != ''"), "host-texts")
    summary = F.count("*").alias("hosts"), F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")
    kinds = {r["bad"]: r for r in hosts.groupBy("bad").agg(*summary).collect()}
    apart = len(kinds) == 2 and kinds[1]["hosts"] >= LEAST_HOSTS and kinds[1]["mean"] - kinds[0]["mean"] > 0.1 + kinds[0]["spread"] + kinds[1]["spread"]
    if not apart:
        return hosts.select("host").limit(0)
    return hosts.where((F.col("bad") == 0) & (F.col("score") > (kinds[0]["mean"] + kinds[1]["mean"]) / 2)).select("host")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row of ``pages``.

    ``verdict`` is that of the longest fitting rule, else ``block`` if ``score``,
    the log odds of an unwanted URL, is over 0, else ``allow``. A null URL or one
    without ``://`` has an empty host and path and is judged by the prior alone.
    Null html adds no words, repeated rows stay, and an empty table gives an
    empty result. Only ``page_id``, ``url`` and ``html`` are read.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    sources = pages.select("html", host.alias("host"))
    splitter = Splitter(word_shares(sources))
    listed = frozenset(UNWANTED)

    @F.pandas_udf("long")
    def first_guess(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hosts in parts:
            yield pd.Series([int(any(w in listed for part in WORDS.findall(h) for w in splitter.split(part))) for h in hosts], dtype="int64")

    @F.pandas_udf("array<string>")
    def tokens(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series([splitter.tokens(h, p) for h, p in zip(hosts, paths)])

    suspects = stored(like_unwanted(sources.withColumn("bad", first_guess("host"))), "suspect-hosts").withColumn("suspect", F.lit(1))
    marked = urls.join(suspects, "host", "left").select(tokens("host", "path").alias("tokens"), F.greatest(first_guess("host"), "suspect").alias("bad"), F.lit(0).alias("part"))
    marked = stored(marked, "url-words")
    bad, every = marked.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    prior, weights = math.log((bad + 1) / (every - bad + 1)), log_ratios(count_words(marked, "tokens", URL_BUCKETS)[0])

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        weigh = lambda token: weights[xxhash.xxh64_intdigest(token, 42) % URL_BUCKETS]  # the hash that Spark takes
        for hosts, paths in parts:
            yield pd.Series([prior + sum(map(weigh, splitter.tokens(h, p))) for h, p in zip(hosts, paths)], dtype=float)

    judged = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("score", score("host", "path"))
    of_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(of_rule, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
