"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage


def _per_id(links: DataFrame, least: Column) -> DataFrame:
    """``least`` for each id ``a``, not yet dealt by it.

    Grouping by the id's hash too makes the join that follows shuffle both inputs, and only
    then can adaptive execution split the links of a well-linked id over several tasks.
    """
    return links.groupBy("a", F.xxhash64("a").alias("_hash")).agg(least.alias("least")).drop("_hash")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id, component``.

    ``links`` has columns ``a, b`` of one ordered type; ids without a link do not
    appear in the result. Rounds alternate between tying each id's larger
    neighbours, then its smaller ones, to the smallest neighbour, until every
    component is a star around its smallest id. The number of links never grows
    and a well-linked id is only ever reduced to a minimum, so no task needs all
    links of one id. Each round is staged in shared storage.
    """
    stars = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _per_id(both, F.least(F.col("a"), F.min("b")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # An id that is its own smallest neighbour keeps its links through the larger ones.
        large = stage(large.where("a <> b"))
        least = _per_id(large, F.min("b"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("link"))
        small = stage(small.select(F.col("link.a").alias("a"), F.col("link.least").alias("b")).where("a <> b").distinct())
        centres = small.select(F.col("b").alias("a")).distinct()
        done = small.join(centres, "a", "left_semi").isEmpty() and small.groupBy("a").count().where("count > 1").isEmpty()
        stars = small
        if done:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(centres.select(F.col("a").alias("id"), F.col("a").alias("component")))
