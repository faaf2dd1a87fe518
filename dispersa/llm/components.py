"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.stored import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every id of ``links``: the smallest id it reaches.

    Each round gives an id the smallest label among its neighbours and then
    the label of its own label, so labels travel in doubling steps.  Every
    round is written to the shared folder.
    """
    forth = links.select(F.col(a).alias("id"), F.col(b).alias("other"))
    both = forth.unionByName(forth.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy("id").agg(F.min("other").alias("m")).select(
        "id", F.least("id", "m").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other") \
            .groupBy("id").agg(F.min("component").alias("near"))
        better = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("step"))
        roots = labels.select(F.col("id").alias("step"), F.col("component").alias("root"))
        moved = stored(better.join(roots, "step").select(
            "id", "before", F.least("step", "root").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return labels
