"""Who works with whom: pairs of members that share several groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.session import materialize


def frequent_pairs(links: DataFrame, group: str, member: str, min_shared: int = 2) -> DataFrame:
    """Pairs of members ``a < b`` that share at least ``min_shared`` groups, with the number ``shared``.

    Rows with a null group or member are left out and repeated rows count once.  All
    pairs of a very large group would be too many, and most share nothing else.  So
    groups are put in order of size, and a member looks for partners in all of its
    groups but the largest: a pair that shares two groups also meets in the smaller
    one.  The groups where a pair meets are counted there.  Only the largest group of
    either member may be missing from that count, so these two are looked up.  Every
    step is a join or a sum that Spark can split within a key.
    """
    if min_shared < 2:
        raise ValueError("pairs that share a single group are not reduced; count them with a plain join")
    distinct = links.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna().distinct()
    distinct = materialize(distinct, "links")
    busy = distinct.groupBy("m").agg(F.count("*").alias("groups")).filter(F.col("groups") >= min_shared)
    kept = materialize(distinct.join(busy, "m").select("g", "m"), "busy-links")
    sizes = kept.groupBy("g").agg(F.count("*").alias("size"))
    sized = kept.join(sizes, "g").withColumn("rank", F.struct("size", "g"))
    # Pairs are many: they carry numbers in place of the members' own values.
    largest = sized.groupBy("m").agg(F.max("rank").alias("last")).withColumn("id", F.monotonically_increasing_id())
    largest = materialize(largest, "largest-groups")
    placed = sized.join(largest, "m").select("g", "id", F.col("last.g").alias("last"), (F.col("rank") < F.col("last")).alias("searched"))
    placed = materialize(placed, "numbered-links")
    a, b = (placed.filter("searched").select("g", F.col("id").alias(side), F.col("last").alias(f"last_{side}")) for side in "ab")
    met = a.join(b, "g").filter("a < b").groupBy("a", "b", "last_a", "last_b").agg(F.count("*").alias("n"))
    met = materialize(met, "met-pairs")

    # A group that is the largest of both is looked up once.
    unseen = F.array_compact(F.array(
        F.struct(F.col("last_a").alias("g"), F.col("b").alias("id")),
        F.when(F.col("last_a") != F.col("last_b"), F.struct(F.col("last_b").alias("g"), F.col("a").alias("id")))))
    asked = met.select("a", "b", F.explode(unseen).alias("x")).select("a", "b", "x.g", "x.id")
    also = asked.join(placed.select("g", "id"), ["g", "id"], "left_semi").select("a", "b", F.lit(1).cast("bigint").alias("n"))
    shared = met.select("a", "b", "n").unionByName(also).groupBy("a", "b").agg(F.sum("n").alias("shared")).filter(F.col("shared") >= min_shared)
    names = {side: largest.select(F.col("id").alias(side), F.col("m").alias(f"name_{side}")) for side in "ab"}
    named = shared.join(names["a"], "a").join(names["b"], "b")
    return named.select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b"), "shared")
