"""Toxicity scores of texts whose insults may be disguised by digits, symbols, spacing or repeated letters.

A disguised word is read as the noisy output of a channel: each of its
characters could stand for a few letters or for nothing. A Viterbi search
through that lattice finds the spelling that channel and character language
model, learned from the whole corpus, find likeliest together. The restored
words are then weighed by how much more often toxic documents hold them, and a
small network turns a document's heaviest words into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.llm.labels import is_held_out, labelled_texts
from entrisk.llm.network import Network, fit_network
from entrisk.llm.table_sums import summed_table

#: What a sign may stand for inside a word, and what may be dropped there.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
DROPPED = ".-_*'~^·"
#: Costs of reading a sign as a letter, of dropping one, and of a word's end between spaced letters.
SIGN_COST, DROP_COST, END_COST = 0.7, 0.7, 2.0
#: Codes of the character model: 0 for a word's edge, then a-z, then other letters by code point.
CODES = 64
#: Rows of the table of word features, which share rows by hash.
FEATURES = 1 << 20
#: Documents with at least this probability count as toxic.
TOXIC_FROM = 0.5
#: Toxic documents that must share a word feature before it weighs anything.
LEAST_SEEN = 4

LETTERS = re.compile(r"[^\W\d_]+")
SIGNS = re.escape("".join(STANDS_FOR) + DROPPED)
#: A letter beside a sign, a letter three times in a row, or a word of signs alone that is no number or price.
DISGUISED = re.compile(rf"[^\W\d_][{SIGNS}]|[{SIGNS}][^\W\d_]|([^\W\d_])\1\1|^(?=.*[@$€])(?![$€]?[\d.,]+[$€]?$)(?!(.)\2*$)[{SIGNS}]{{3,}}$")
#: What ends a word or stands around it without being part of its spelling.
AROUND, AFTER = DROPPED + "\",;:?)]}[{«»„“”‘’…", "!"
SPACED = re.compile(r"(?<![\w@$])(?:[^\W_]|[@$])(?:[ .\-_*]{1,2}[\w@$!](?![\w@$])){2,}")


def letter_code(letter: str) -> int:
    if "a" <= letter <= "z":
        return ord(letter) - 96
    return 27 + ord(letter) % 37 if letter.isalpha() else 0


def trigram_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """How often each letter follows each two others, word edges included, in lower-cased texts."""
    codes = np.fromiter((letter_code(chr(c)) for c in range(0x10000)), np.int32, 0x10000)
    total, waiting, size = np.zeros(CODES**3), [], 0
    for batch in batches:
        for text in batch.column(0):
            points = np.frombuffer((text.as_py() or "").lower().encode("utf-32-le", "replace"), np.uint32)
            code = np.concatenate([[0, 0], codes[np.minimum(points, 0xFFFF)], [0]])
            waiting.append((code[:-2] * CODES + code[1:-1]) * CODES + code[2:])
            size += len(code)
            if size > 2_000_000:
                total += np.bincount(np.concatenate(waiting), minlength=CODES**3)
                waiting, size = [], 0
    if waiting:
        total += np.bincount(np.concatenate(waiting), minlength=CODES**3)
    return total


def letter_costs(documents: DataFrame) -> np.ndarray:
    """Negative log probability of a letter after two others, over all texts."""
    counts = summed_table(documents.select("text"), trigram_counts, CODES**3).reshape(CODES, CODES, CODES) + 0.05
    return -np.log(counts / counts.sum(2, keepdims=True))


def restore(word: str, costs: np.ndarray, spaced: bool = False) -> str:
    """The likeliest plain spelling of a lower-case word under the channel and the character model."""
    steps: list[list[tuple[str, float]]] = []
    for sign, run in groupby(word):
        length = len(list(run))
        if sign.isalpha():
            if length < 3:
                steps += [[(sign, 0.0)]] * length
            else:  # a drawn-out letter is written once or twice
                steps.append([(sign, 0.0), (sign * 2, 0.5)])
        else:
            options = [(x, SIGN_COST) for x in STANDS_FOR.get(sign, "")] + [("", DROP_COST * (1 if sign in DROPPED else 3))]
            steps += [options] * min(length, 3)
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # spellings as nested pairs, so that a step takes as long in long words
    for step in steps:
        ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
        for state, (cost, text) in best.items():
            for letters, own in step:
                for put in (letters, " " + letters) if spaced and letters and text else (letters,):
                    (a, b), now = state, cost + own + (END_COST if put[:1] == " " else 0.0)
                    for letter in put:
                        c = letter_code(letter)
                        now += costs[a, b, c]
                        a, b = b, c
                    if (a, b) not in ahead or now < ahead[a, b][0]:
                        ahead[a, b] = (now, (text, put) if put else text)
        best = ahead
    text, parts = min(((cost + costs[a, b, 0], text) for (a, b), (cost, text) in best.items()), key=lambda x: x[0])[1], []
    while text:
        text, put = text
        parts.append(put)
    return "".join(reversed(parts))


class Restorer:
    """Lower-case words of a text, disguised ones restored."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    def tokens(self, text: str | None) -> list[str]:
        """White-space tokens; letters spaced out one by one are joined to words first."""
        text = (text or "").lower()
        return SPACED.sub(lambda m: restore(re.sub(r"[ .\-_*]", "", m[0]), self.costs, spaced=True), text).split()

    def words(self, token: str) -> list[str]:
        core = token.strip(AROUND).rstrip(AROUND + AFTER)
        return LETTERS.findall(restore(core, self.costs) if DISGUISED.search(core) else token)

    def features(self, token: str) -> list[int]:
        """Table rows of the words in a token and of their beginnings."""
        found = []
        for word in self.words(token):
            found += [zlib.crc32(x.encode()) % FEATURES for x in (word, word[:5] + "+", word[:4] + "-")[: 3 if len(word) > 5 else 1]]
        return found


class TokenRows(dict):
    """Token to its feature rows, remembered for at most 300,000 tokens."""

    def __init__(self, restorer: Restorer):
        super().__init__()
        self.restorer = restorer

    def __missing__(self, token: str) -> list[int]:
        if len(self) > 300_000:
            self.clear()
        self[token] = rows = self.restorer.features(token)
        return rows


class TokenWeights(dict):
    """Token to the weight of its heaviest feature, remembered for at most 300,000 tokens."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> float:
        if len(self) > 300_000:
            self.clear()
        self[token] = weight = max((self.model.weights[x] for x in self.model.restorer.features(token)), default=0.0)
        return weight


@dataclass
class ToxicityModel:
    """Feature weights and the network over a document's heaviest words."""

    restorer: Restorer
    weights: np.ndarray
    network: Network | None = None
    known: TokenWeights = field(init=False)

    def __post_init__(self):
        self.known = TokenWeights(self)

    def __reduce__(self):
        return ToxicityModel, (self.restorer, self.weights, self.network)

    def heaviest(self, text: str | None) -> list[float]:
        """The four largest word weights, how many words weigh much, and the logarithm of all words."""
        tokens = self.restorer.tokens(text)
        weights = np.fromiter(map(self.known.__getitem__, tokens), np.float64, len(tokens))
        top = np.sort(np.partition(np.append(weights, np.zeros(4)), -4)[-4:])
        return [*top, float(np.log1p(np.count_nonzero(weights > 2.5))), float(np.log1p(len(tokens)))]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return self.network.probability(np.array([self.heaviest(text) for text in texts]).reshape(-1, 6))


def feature_weights(texts: DataFrame, restorer: Restorer) -> np.ndarray:
    """Log ratio of how many toxic and how many other documents hold each feature; 0 where it is rarely seen or not toxic."""

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        table, rows = np.zeros((2, FEATURES + 1), np.float32), TokenRows(restorer)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                held = {x for token in set(restorer.tokens(text.as_py())) for x in rows[token]}
                table[label, list(held)] += 1
                table[label, FEATURES] += 1
        return table.ravel()

    clean, toxic = summed_table(texts.repartition(16), count, 2 * (FEATURES + 1)).reshape(2, -1)
    ratio = np.log((toxic + 0.5) / (toxic[-1] + 1)) - np.log((clean + 0.5) / (clean[-1] + 1))
    return np.where(toxic >= LEAST_SEEN, np.maximum(ratio, 0), 0)[:-1].astype(np.float32)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The character model from all texts; word weights from one half of a bounded labelled sample, the network from the other.

    Without labels of both kinds every text scores 0.5.
    """
    restorer = Restorer(letter_costs(documents))
    known = labelled_texts(documents, labels, "toxic").withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
    model = ToxicityModel(restorer, feature_weights(known.where("half = 0").select("text", "label"), restorer))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"features": [model.heaviest(x) for x in frame["text"]], "label": frame["label"]})

    rest = known.where("half = 1").select("text", "label").mapInPandas(weigh, "features array<double>, label int").toPandas()
    if rest["label"].nunique() == 2:
        model.network = fit_network(np.array(rest["features"].tolist()), rest["label"].to_numpy(), hidden=8)
    else:
        model.network = Network(np.zeros(6), np.ones(6), [np.zeros((6, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic as a column; never evaluated twice for a row."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.scores(part))

    return score.asNondeterministic()(text)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic``; a null label or id is passed over
    and of repeated ids the higher label counts. Null and empty texts are scored
    as texts without words. Only ``doc_id`` and ``text`` are read, repeated rows
    stay, and an empty table gives an empty result.
    """
    model = fit_toxicity(documents, labels)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), toxicity_score(model, F.col("text")).alias("score")
    ).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def keep_civil_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, whose text is not toxic."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    scored = documents.select(F.struct(*columns).alias("row"), toxicity_score(fit_toxicity(documents, labels), F.col("text")).alias("score"))
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
