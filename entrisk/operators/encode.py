"""Category encoders, each fitted as a mapping table and applied by one join for all columns.

No dictionary is pulled to the driver. A fitted mapping is stored once in the
checkpoint folder, so the input is scanned once to fit and once to encode. To
encode, the columns are unpivoted to (id, column, value) rows, joined with the
mapping and gathered by ``id``, which must be unique. Columns with few values are
joined by broadcast, where each row's codes are gathered before any shuffle. Only
those with many values take a shuffle join, whose hot values the skew-join rule
splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrisk.operators.rank import global_rank
from entrisk.sources.checkpoint import stored


#: Columns with at most so many values are looked up without a shuffle.
FEW_VALUES = 50_000


def look_up(df: DataFrame, cols: Sequence[str], mapping: DataFrame, outputs: Mapping[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """(id, ...): what ``mapping`` says about each row's value in every column of ``cols``.

    ``mapping`` has one row per ``_name`` and ``_value``; NULL matches NULL. Each
    entry of ``outputs``, such as ``{"{}_COUNT": F.col("_n")}``, becomes one column
    per entry of ``cols``. It may also use the columns ``keep`` of ``df``, and sees
    NULLs where the mapping has no row.
    """
    sizes = {row["_name"]: row["count"] for row in mapping.groupBy("_name").count().collect()}
    few = [c for c in cols if sizes.get(c, 0) <= FEW_VALUES]
    many = [c for c in cols if c not in few]
    known = mapping.withColumnsRenamed({"_name": "_known_name", "_value": "_known_value"})
    same = (F.col("_name") == F.col("_known_name")) & F.col("_value").eqNullSafe(F.col("_known_value"))

    def found(some: list[str]) -> DataFrame:
        part = known.where(F.col("_known_name").isin(some))
        rows = unpivot_text(df, some, ["id", *keep]).join(F.broadcast(part) if some is few else part, same, "left")
        return rows.select("id", "_name", *[c.alias(f"_out{i}") for i, c in enumerate(outputs.values())])

    rows = found(few).unionByName(found(many)) if few and many else found(few if few else many)
    return rows.groupBy("id").agg(
        *[F.max(F.when(F.col("_name") == c, F.col(f"_out{i}"))).alias(name.format(c)) for i, name in enumerate(outputs) for c in cols]
    )


def _attach(df: DataFrame, codes: DataFrame, whole: bool = True) -> DataFrame:
    """``df`` with the columns of ``codes`` added, or put in place of its own; ``codes`` alone unless ``whole``."""
    if not whole:
        return codes
    rest = [c for c in df.columns if c == "id" or c not in codes.columns]
    joined = df.select(*rest).join(codes, "id") if len(rest) > 1 else codes
    return joined.select(*df.columns, *[c for c in codes.columns if c not in df.columns])


def value_counts(df: DataFrame, cols: Sequence[str], suffix: str = "_COUNT") -> DataFrame:
    """(id, ...): for each column of ``cols``, how many rows share the row's value; NULL for NULL."""
    profile = stored(category_profile(df, cols).select("_name", "_value", "_n"), "category-counts")
    return look_up(df, cols, profile, {"{}" + suffix: F.col("_n")})


def count_encode(df: DataFrame, cols: Sequence[str], suffix: str = "_COUNT") -> DataFrame:
    """Add ``c + suffix``: rows sharing each row's value of ``c``; NULL for NULL."""
    return _attach(df, value_counts(df, cols, suffix))


def _spread(df: DataFrame) -> DataFrame:
    """``df`` in partitions of bounded size: one stretch of a compressed file can hold more values than a task should gather."""
    return df.hint("rebalance")


def unpivot_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., _name, _value) rows, one per column of ``cols``, values as text.

    One scan: each input row is expanded in place by ``explode``.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("_name"), F.col(c).cast("string").alias("_value")) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("_pair")).select(*keep, "_pair._name", "_pair._value")


def first_appearance_mapping(df: DataFrame, cols: Sequence[str], order: Column) -> DataFrame:
    """(_name, _value, _code): 0, 1, 2, ... in order of each value's first row, for every value but NULL.

    ``order`` is a total row order (the stored order). All columns are fitted in
    one unpivoted aggregate and one global rank.
    """
    long = unpivot_text(df.withColumn("_fa_order", order), cols, ["_fa_order"]).where(F.col("_value").isNotNull())
    firsts = long.groupBy("_name", "_value").agg(F.min("_fa_order").alias("_first"))
    ranked = global_rank(firsts, ["_name", "_first"], out="_pos")
    starts = ranked.groupBy("_name").agg(F.min("_pos").alias("_start"))
    return ranked.join(starts, "_name").select("_name", "_value", (F.col("_pos") - F.col("_start")).alias("_code"))


def first_appearance_codes(
    df: DataFrame, cols: Sequence[str], order: Column, missing_code: int = -1
) -> DataFrame:
    """Replace each column by its ``first_appearance_mapping``; NULL gets ``missing_code``."""
    return apply_codes(df, cols, first_appearance_mapping(df, cols, order), missing_code)


def sorted_codes(df: DataFrame, cols: Sequence[str], nulls_last: bool = True) -> DataFrame:
    """Replace each column by the zero-based position of its value in sorted order.

    Numbers sort by value, text by code point ('10' before '2'). NULL is one
    more value sorted last (or first with ``nulls_last=False``).
    """
    types = dict(df.dtypes)
    entries = []
    for c in cols:
        numeric = types[c] != "string"
        entries.append(
            F.struct(
                F.lit(c).alias("_name"),
                F.col(c).cast("string").alias("_value"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("_num"),
                (F.lit(None).cast("string") if numeric else F.col(c)).alias("_text"),
            )
        )
    long = _spread(df.select(*cols)).select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    distinct = long.distinct().withColumn(
        "_null_rank", F.col("_value").isNull().cast("int") * (1 if nulls_last else -1)
    )
    ranked = global_rank(distinct, ["_name", "_null_rank", "_num", "_text"], out="_pos")
    starts = ranked.groupBy("_name").agg(F.min("_pos").alias("_start"))
    mapping = ranked.join(starts, "_name").select(
        "_name", "_value", (F.col("_pos") - F.col("_start")).alias("_code")
    )
    return apply_codes(df, cols, mapping, None)


def apply_codes(df: DataFrame, cols: Sequence[str], mapping: DataFrame, missing_code: int | None) -> DataFrame:
    """Replace each column of ``df``, in which ``id`` is unique, by the codes of its values."""
    code = F.col("_code") if missing_code is None else F.coalesce("_code", F.lit(missing_code))
    return _attach(df, look_up(df, cols, stored(mapping, "category-codes"), {"{}": code.cast("long")}))


def category_profile(df: DataFrame, cols: Sequence[str], order: Column | None = None) -> DataFrame:
    """(_name, _value, _n, _first) for every non-NULL value of every column.

    One unpivoted aggregate: rows per value and, with ``order``, the value's
    first row. Values are compared as text, which is exact for integer codes
    and for text.
    """
    o = order if order is not None else F.lit(None)
    long = unpivot_text(df.withColumn("_o", o), cols, ["_o"])
    return (
        long.where(F.col("_value").isNotNull())
        .groupBy("_name", "_value")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_o").alias("_first"))
    )


def counts_collapse_codes(
    df: DataFrame,
    cols: Sequence[str],
    order: Column,
    coded: Sequence[str],
    min_count: int = 10,
    sentinel: str = "-1",
    count_suffix: str = "_COUNT",
    whole: bool = True,
) -> DataFrame:
    """Category counts, rare collapse and first-appearance codes in one fit.

    Adds ``c + count_suffix`` (rows sharing the raw value, NULL for NULL),
    replaces every column by its collapsed value (held by fewer than
    ``min_count`` rows: ``sentinel``) and the ``coded`` columns by the
    zero-based first-appearance code of the collapsed value (NULL: -1). All
    numbers come from one ``category_profile``; a collapsed value's first row
    is the earliest first row among the raw values it gathers. Unless ``whole``,
    other columns than ``id`` are left out, which spares a join.
    """
    profile = stored(category_profile(df, cols, order), "category-profile")
    collapsed = profile.withColumn(
        "_cv", F.when(F.col("_n") < min_count, F.lit(sentinel)).otherwise(F.col("_value"))
    )
    firsts = (
        collapsed.where(F.col("_name").isin(list(coded)))
        .groupBy("_name", "_cv")
        .agg(F.min("_first").alias("_cfirst"))
    )
    ranked = global_rank(firsts, ["_name", "_cfirst"], out="_pos")
    starts = ranked.groupBy("_name").agg(F.min("_pos").alias("_start"))
    codes = ranked.join(starts, "_name").select(
        "_name", "_cv", (F.col("_pos") - F.col("_start")).alias("_code")
    )
    mapping = stored(collapsed.join(codes, ["_name", "_cv"], "left").drop("_first"), "category-codes")
    found = look_up(df, cols, mapping, {"{}" + count_suffix: F.col("_n"), "_cv_{}": F.col("_cv"), "_code_{}": F.coalesce("_code", F.lit(-1)).cast("long")})
    types = dict(df.dtypes)
    values = {c: F.col(f"_code_{c}") if c in coded else F.col(f"_cv_{c}").cast(types[c]) for c in cols}
    return _attach(df, found.select("id", *[f"{c}{count_suffix}" for c in cols], *[v.alias(c) for c, v in values.items()]), whole)


def distinct_encode(
    df: DataFrame, cols: Sequence[str], key: str = "id", suffix: str = "_unique", whole: bool = True
) -> DataFrame:
    """Add ``c + suffix``: distinct ``key`` values sharing each row's value of ``c``.

    One unpivoted aggregate: distinct keys per (column, value). Unless ``whole``,
    only ``id`` and the counts are returned, which spares a join.
    """
    long = unpivot_text(df, cols, [key]).where(F.col("_value").isNotNull())
    counts = stored(long.groupBy("_name", "_value").agg(F.count_distinct(key).alias("_d")), "distinct-counts")
    return _attach(df, look_up(df, cols, counts, {"{}" + suffix: F.col("_d")}), whole)


def smoothing_weight(n: Column, k: float = 1.0, s: float = 1.0) -> Column:
    """Sigmoid weight of a category's own mean: 1 / (1 + exp(-(n - k) / s))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(k)) / F.lit(s)))


def smoothed_mean(n: Column, total: Column, prior: Column, k: float = 1.0, s: float = 1.0) -> Column:
    """w * mean + (1 - w) * prior, the prior alone when n <= 1."""
    w = smoothing_weight(n, k, s)
    mean = F.try_divide(total, n.cast("double"))
    return F.when(n > 1, w * mean + (F.lit(1.0) - w) * prior).otherwise(prior)


def target_encode(
    df: DataFrame,
    cols: Sequence[str],
    label: str = "label",
    fold: str | None = None,
    prefix: str = "te_",
    k: float = 1.0,
    smoothing: float = 1.0,
    whole: bool = True,
) -> DataFrame:
    """Add ``prefix + c``: sigmoid-smoothed label mean of each row's category.

    NULL is its own category. Fitted on rows with a label. With ``fold``, a
    labelled row in fold f is encoded from labelled rows outside f only (its
    prior included): per-(value, fold) sums are subtracted from per-value
    totals, so no fold loop and no label leaks into its own fold. Rows
    without a fold use all labelled rows. Unless ``whole``, only ``id`` and the
    means are returned, which spares a join.
    """
    labelled = df.where(F.col(label).isNotNull())
    fold_col = F.col(fold) if fold else F.lit(None).cast("int")

    # Label count and sum per fold: one row per fold value, a handful of scalars.
    parts = labelled.groupBy(fold_col.alias("_f")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s")
    ).collect()
    all_n = sum(r["n"] for r in parts)
    all_s = sum(r["s"] or 0.0 for r in parts)
    prior_all = all_s / all_n if all_n else None
    prior = F.lit(prior_all).cast("double")
    if fold:
        for r in parts:
            rest_n = all_n - r["n"]
            value = (all_s - (r["s"] or 0.0)) / rest_n if rest_n else None
            prior = F.when(fold_col == F.lit(r["_f"]), F.lit(value).cast("double")).otherwise(prior)

    # Label count and sum per (column, value, fold) for every column in one aggregate.
    long = unpivot_text(labelled.withColumn("_f", fold_col).withColumn("_y", F.col(label).cast("double")), cols, ["_f", "_y"])
    per = long.groupBy("_name", "_value", "_f").agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_s"))
    by_fold = F.collect_list(F.struct("_f", "_n", "_s"))  # as many entries as there are folds
    sums = stored(per.groupBy("_name", "_value").agg(by_fold.alias("_folds")), "label-sums")
    outside = F.filter("_folds", lambda part: ~part["_f"].eqNullSafe(F.col("_own_fold")) | F.col("_own_fold").isNull())
    n = F.coalesce(F.aggregate(outside, F.lit(0).cast("long"), lambda total, part: total + part["_n"]), F.lit(0))
    total = F.coalesce(F.aggregate(outside, F.lit(0.0), lambda total, part: total + part["_s"]), F.lit(0.0))
    asked = df.withColumn("_own_fold", fold_col).withColumn("_prior", prior)
    encoded = look_up(asked, cols, sums, {prefix + "{}": smoothed_mean(n, total, F.col("_prior"), k, smoothing)}, ["_own_fold", "_prior"])
    return _attach(df, encoded, whole)
