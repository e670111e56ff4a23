"""Per-entity text vectors reduced by a truncated SVD.

Each entity's values of a text column form one document, one token per value.
Term counts are aggregated per (entity, term) before anything is grouped by
entity, so a document's size is bounded by the vocabulary, never by the rows
of a hot entity. Terms are numbered by a distributed rank and documents are
sparse, so the vocabulary has no limit. The SVD is MLlib's
``RowMatrix.computeSVD`` (uncentred); of its results, only the loadings of the
wanted components, a few numbers per term, pass through the driver.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from entrisk.operators.rank import global_rank
from entrisk.sources.checkpoint import scratch_path, stored


def term_counts(df: DataFrame, key: str, col: str, min_len: int = 2) -> DataFrame:
    """(key, term, tf): lower-cased tokens of at least ``min_len`` characters."""
    term = F.lower(F.col(col))
    return (
        df.select(F.col(key).alias("_key"), term.alias("term"))
        .where(F.length("term") >= min_len)
        .groupBy("_key", "term")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def tfidf_weights(df: DataFrame, key: str, col: str) -> DataFrame:
    """tf * (ln((1 + N) / (1 + df)) + 1), each document scaled to unit L2 norm.

    N counts every entity with rows, also one whose tokens were all dropped.
    """
    counts = term_counts(df, key, col)
    n_docs = df.select(key).distinct().count()
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    weighted = counts.join(doc_freq, "term").withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0))
    )
    norms = weighted.groupBy("_key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return weighted.join(norms, "_key").select(
        "_key", "term", F.when(F.col("_norm") > 0, F.col("w") / F.col("_norm")).otherwise(F.lit(0.0)).alias("w")
    )


def raw_weights(df: DataFrame, key: str, col: str) -> DataFrame:
    return term_counts(df, key, col).select("_key", "term", F.col("tf").alias("w"))


def sparse_documents(entries: DataFrame, size: int) -> DataFrame:
    """(v): one sparse vector of length ``size`` per ``_key`` from its entries (``i``, ``w``).

    SQL can't build vectors, but their stored form is a plain struct, which is
    written and read back as vectors.
    """
    listed = entries.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("i", "w"))).alias("e"))
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"), F.col("e.i").alias("indices"), F.col("e.w").alias("values"))
    spark, path = entries.sparkSession, scratch_path(entries.sparkSession, "documents")
    listed.select(parts.alias("v")).write.parquet(path)
    return spark.read.schema(StructType([StructField("v", VectorUDT())])).parquet(path)


def component_loadings(entries: DataFrame, size: int, n: int) -> list[list[float]]:
    """The top ``n`` right singular vectors of the documents; those without a singular value above 0 are left out.

    Signs make each component's largest-magnitude loading positive.
    """
    rows = MLUtils.convertVectorColumnsFromML(sparse_documents(entries, size), "v")
    svd = RowMatrix(rows).computeSVD(min(n, size), computeU=False)
    found = []
    for sigma, column in zip(svd.s.toArray(), svd.V.toArray().T):
        if sigma > 0:
            found.append((-column if column[abs(column).argmax()] < 0 else column).tolist())
    return found


def entity_svd(df: DataFrame, key: str, col: str, n: int = 2, tfidf: bool = True) -> DataFrame:
    """Projections of each entity's document on the top ``n`` components; 0 for an entity or component without any."""
    prefix = f"svd_{'tfidf' if tfidf else 'countvec'}_{col}"
    weights = stored(tfidf_weights(df, key, col) if tfidf else raw_weights(df, key, col), "term-weights")
    terms = stored(global_rank(weights.select("term").distinct(), ["term"], out="i").select("term", F.col("i").cast("int")), "term-numbers")
    size = terms.count()
    entries = weights.join(terms, "term").select("_key", "i", "w")
    loadings = component_loadings(entries, size, n) if size else []
    columns = [*loadings, *[[0.0] * size] * (n - len(loadings))]
    table = df.sparkSession.createDataFrame(list(zip(range(size), *columns)), ", ".join(["i int", *[f"_c{j} double" for j in range(n)]]))
    projected = entries.join(table, "i").groupBy("_key").agg(*[F.sum(F.col("w") * F.col(f"_c{j}")).alias(f"{prefix}_{j}") for j in range(n)])
    everyone = df.select(F.col(key).alias("_key")).distinct()
    return everyone.join(projected, "_key", "left").fillna(0.0).withColumnRenamed("_key", key)
