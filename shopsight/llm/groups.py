"""Connected groups of linked ids, found by joins that keep every step distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.scratch import written


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id it reaches, for every id in the links ``a``, ``b``.

    Each round takes the smallest label among the neighbours and then the label of
    that label, so chains shorten quickly. Labels are written out after each round,
    so a lost executor repeats one round at most. Links to itself or with null are ignored.
    """
    links = links.filter("a != b").select("a", "b")
    both = written(links.union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                     .select("id", F.least("id", "near").alias("group")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near")))
        hooked = labels.join(near, "id").select("id", F.least("group", "near").alias("next"), "group")
        ahead = labels.select(F.col("id").alias("next"), F.col("group").alias("beyond"))
        following = written(hooked.join(ahead, "next")
                            .select("id", F.least("next", "beyond").alias("group"),
                                    (F.least("next", "beyond") != F.col("group")).alias("moved")), "labels")
        if not following.filter("moved").head(1):
            return following.select("id", "group")
        labels = following.select("id", "group")
