"""Byte-level BPE token ids by a SentencePiece model written straight from a rank file.

Each of the 256 bytes is mapped to one printable character, every token of the
vocabulary becomes a piece of such characters, and its score is its negative
rank, so that SentencePiece merges pairs in the order of the ranks. The model
normalises nothing and adds no marks. Texts are first cut by the split pattern,
and each cut is encoded by itself; ids map back to bytes by the inverse table.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

#: How a text is cut before encoding; white space is Unicode's, without the ASCII separators that Python adds.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same cuts for texts of ASCII and accented Latin letters alone, by the faster standard library.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+"
NOT_LATIN = rf"[^\x00-\x1b\x20-\x7f{LATIN}]"
#: Bytes 0-255 as characters that SentencePiece treats as plain letters.
BYTE_LETTERS = "".join(chr(0x4E00 + byte) for byte in range(256))
#: For bytes read as Latin-1; 255 occurs in no UTF-8 text and becomes a mark that is in no piece.
TO_LETTERS = dict(enumerate(BYTE_LETTERS[:255])) | {255: "|"}
#: Cuts whose ids a task remembers; beyond them it starts anew.
REMEMBERED = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank in each line), in the order of their ranks."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in pairs]


def serialise_model(tokens: Iterable[bytes]) -> bytes:
    """A SentencePiece BPE model in which piece number and negative score both equal a token's rank."""
    model = proto.ModelProto()
    rank = -1
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(map(BYTE_LETTERS.__getitem__, token)), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.vocab_size = proto.TrainerSpec.BPE, rank + 2
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = rank + 1, -1, -1, -1
    normalizer.name, normalizer.precompiled_charsmap = "identity", b""
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids, and decodes those to bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self._whole = {token: rank for rank, token in enumerate(tokens)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self._cut = regex.compile(SPLIT_PATTERN).findall
        self._cut_latin, self._not_latin = re.compile(LATIN_PATTERN).findall, re.compile(NOT_LATIN).search
        self._known: dict[str, bytes] = {}

    def _encode_cuts(self, cuts: list[str]) -> None:
        """Remembers the ids of new cuts: a cut that is a token itself has that rank, others are merged.

        The others go to the model in one string. What parts them is no piece of
        the model, so nothing merges across it and it comes back as the unknown id.
        """
        merged = []
        for cut in cuts:
            rank = self._whole.get(cut.encode())
            if rank is None:
                merged.append(cut)
            else:
                self._known[cut] = rank.to_bytes(4, "little")
        if merged:
            text = "\u00ff".join(cut.encode().decode("latin-1") for cut in [*merged, ""]).translate(TO_LETTERS)
            ids = np.array(self._model.encode(text, num_threads=1), "<u4")
            ends, data, start = np.flatnonzero(ids == len(self.tokens)).tolist(), ids.tobytes(), 0
            for cut, end in zip(merged, ends, strict=True):
                self._known[cut] = data[4 * start : 4 * end]
                start = end + 1

    def encode(self, text: str) -> bytes:
        cuts = (self._cut if self._not_latin(text) else self._cut_latin)(text)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        if new := set(cuts).difference(self._known):
            self._encode_cuts(list(new))
        return b"".join(map(self._known.__getitem__, cuts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _shipped(name: str) -> ByteBpe:
    return ByteBpe(read_ranks(SparkFiles.get(name)))


def ship_ranks(spark: SparkSession, rank_file: str) -> str:
    """Sends the rank file to every executor; returns the name under which tasks find it."""
    spark.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row's whole text.

    Only ``doc_id`` and ``text`` are read. A null text counts as empty and has
    no ids. Repeated rows stay, and null doc_ids are passed through.
    """
    name = ship_ranks(documents.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shipped(name)
        for batch in batches:
            for at in range(0, len(batch), 500):  # ids of a few texts at a time
                part = batch.slice(at, 500)
                ids = [bpe.encode(x.as_py() or "") for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (binary, the bytes of the text) for ids as ``encode_documents`` returns them."""
    name = ship_ranks(encoded.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shipped(name)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [bpe.decode(x.as_py() or b"") for x in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encodes every text and decodes its ids: token count, and SHA-256 of the ids and of the decoded bytes."""
    decoded = decode_documents(encode_documents(documents, rank_file), rank_file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents under the multilingual vocabulary."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), rank_file())
