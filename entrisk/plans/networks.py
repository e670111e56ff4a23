"""What companies have in common: shared addresses and shared people, over any number of steps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.operators.components import connected_components
from entrisk.operators.rank import global_rank
from entrisk.sources.checkpoint import freeze, stored
from entrisk.sources.tables import read_table

#: Largest error of an address score, and rounds between two cuts of the lineage.
PRECISION, ROUNDS_AT_ONCE = 1e-10, 4


def _spread(links: DataFrame, own: DataFrame) -> DataFrame:
    """(address, score) with score = own + half the weighted mean score of the linked addresses.

    ``links`` has ``address``, ``near`` and ``weight``; each address's weights
    add up to 0.5. Plain rounds would halve the error each time. As the solution
    operator's eigenvalues are known to lie between 0 and 0.5, Chebyshev steps,
    which also look back one round, cut it to about a sixth.
    """
    radius, shift = 1 / 3, 4 / 3
    rounds = math.ceil(math.log(PRECISION / (4 * math.sqrt(own.count() + 1))) / math.log(3 - math.sqrt(8)))
    scores, step = own.select("address", "own", F.col("own").alias("score"), F.col("own").alias("before")), 1.0
    for i in range(1, rounds + 1):
        near = scores.select(F.col("address").alias("near"), F.col("score").alias("_near"))
        means = links.join(near, "near").groupBy("address").agg(F.sum(F.col("weight") * F.col("_near")).alias("_mean"))
        moved = shift * (F.col("own") + F.col("_mean") - F.col("score")) + F.col("score")
        scores = scores.join(means, "address").select(
            "address", "own", (step * (moved - F.col("before")) + F.col("before")).alias("score"), F.col("score").alias("before")
        )
        step = 1 / (1 - radius**2 / 2) if i == 1 else 1 / (1 - radius**2 * step / 4)
        if i % ROUNDS_AT_ONCE == 0:
            scores = freeze(scores)
    return scores.select("address", "score")


def shared_address_risk(base: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, score) from 0 to 1: how close each company is to unlawful ones through shared addresses.

    Half of a company's score is its own label (1 if unlawful, else 0), half the
    mean over its addresses (different values of ``dom`` and ``oploc``) of the mean
    score of all companies there. Without an address the score is the label.
    Companies that share both addresses are added up first, so a common address
    is as many rows as it has partner addresses.
    """
    known = labels.where("label = 1").select("id", F.lit(1.0).alias("seed"))
    places = F.array_sort(F.array_distinct(F.filter(F.array("dom", "oploc"), lambda a: a.isNotNull() & (a != ""))))
    companies = base.select("id", places.alias("places")).join(known, "id", "left").fillna(0.0, ["seed"])
    pairs = companies.where(F.size("places") > 0).groupBy("places").agg(F.count("*").alias("n"), F.sum("seed").alias("seeds"))
    pairs = stored(pairs, "address-pairs")
    ends = pairs.select(F.explode("places").alias("address"), "places", "n", "seeds")
    sizes = stored(ends.groupBy("address").agg(F.sum("n").alias("all"), (F.sum("seeds") / F.sum("n") / 2).alias("own")), "address-sizes")
    links = ends.join(sizes, "address").select(
        "address", F.explode("places").alias("near"), (F.col("n") / F.size("places") / F.col("all") / 2).alias("weight")
    )
    links = stored(links.groupBy("address", "near").agg(F.sum("weight").alias("weight")), "address-links")
    scores = freeze(_spread(links, sizes.select("address", "own")))
    around = companies.select("id", F.explode("places").alias("address")).join(scores, "address").groupBy("id").agg(F.avg("score").alias("_around"))
    return companies.join(around, "id", "left").select("id", F.coalesce((F.col("seed") + F.col("_around")) / 2, "seed").alias("score"))


def address_risk_spread(spark: SparkSession, root: str) -> DataFrame:
    """How close each company stands to known unlawful companies through shared addresses."""
    return shared_address_risk(read_table(spark, root, "base_info"), read_table(spark, root, "entprise_info"))


def grouped_by_people(change: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, group_id, companies, unlawful): companies joined by the people in their registry changes.

    Two companies are linked if one person code (16 hex digits in ``bgq`` or
    ``bgh``) stands in changes of both on one day. A group is named after its
    smallest id; a company without links is a group of its own.
    """
    # companies are numbered in the order of their ids, as every round would send long ids again
    companies = stored(global_rank(change.select("id").where("id IS NOT NULL").distinct(), ["id"], "company"), "companies")
    people = [F.when(F.col(c).rlike(r"\A[0-9a-f]{16}\z"), F.conv(c, 16, -10).cast("long")) for c in ("bgq", "bgh")]
    changes = change.select("id", F.substring(F.col("bgrq").cast("string"), 1, 8).alias("day"), F.array_distinct(F.array_compact(F.array(*people))).alias("people"))
    seen = changes.where(F.size("people") > 0).join(companies, "id").select("company", "day", F.explode("people").alias("person"))
    seen = stored(seen, "people-of-changes")
    # everyone of a day and person is linked to the first company there, so many companies need no pairs
    first = seen.groupBy("day", "person").agg(F.min("company").alias("b"), F.max("company").alias("last")).where("b < last").drop("last")
    links = seen.join(stored(first, "shared-people"), ["day", "person"]).select(F.col("company").alias("a"), "b")
    groups = connected_components(links).withColumnRenamed("node", "company")
    members = companies.join(groups, "company", "left").select("id", F.coalesce("component", "company").alias("group"))
    members = stored(members.join(labels.select("id", "label"), "id", "left"), "company-groups")
    sizes = members.groupBy("group").agg(F.count("*").alias("companies"), F.count_if(F.col("label") == 1).alias("unlawful"))
    named = sizes.join(companies.select(F.col("company").alias("group"), F.col("id").alias("group_id")), "group")
    return members.join(named, "group").select("id", "group_id", "companies", "unlawful")


def company_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of companies whose registry changes involve the same people on the same days."""
    return grouped_by_people(read_table(spark, root, "change_info"), read_table(spark, root, "entprise_info"))
