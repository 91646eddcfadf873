"""Connected families of bike models linked through shared compatible parts.

Label propagation on the bipartite bike-part graph: every bike starts labelled with its own
code, each part takes the smallest label of its bikes, each bike the smallest label of its
parts, and then the label of its label (pointer jumping, which halves long chains every
round), until no label changes. Each round is grouped minimums, which combine partially
on the map side, so a part that fits most bikes is no hot spot. Labels are written to the
checkpoint folder every round, so the plan stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bike_families(bikes: DataFrame, parts: DataFrame, compatibility: DataFrame) -> DataFrame:
    """One row per bike: bike_code and family, the smallest bike code of its family."""
    edges = (
        compatibility.select("bike_code", "part_code").distinct()
        .join(bikes.select("bike_code").distinct(), "bike_code", "left_semi")
        .join(parts.select("part_code").distinct(), "part_code", "left_semi")
    ).checkpoint()
    labels = bikes.select("bike_code").distinct().withColumn("family", F.col("bike_code")).checkpoint()
    while True:
        part_label = edges.join(labels, "bike_code").groupBy("part_code").agg(F.min("family").alias("family"))
        offered = edges.join(part_label, "part_code").groupBy("bike_code").agg(F.min("family").alias("offer"))
        proposed = labels.join(offered, "bike_code", "left").select(
            "bike_code", F.col("family").alias("old"), F.least("family", F.coalesce("offer", "family")).alias("family")
        )
        hops = proposed.select(F.col("bike_code").alias("family"), F.col("family").alias("hop"))
        updated = (
            proposed.join(hops, "family", "left")
            .select("bike_code", F.least("family", F.coalesce("hop", "family")).alias("family"), "old")
            .withColumn("_moved", F.col("family") < F.col("old"))
            .drop("old")
            .checkpoint()
        )
        moved = updated.filter("_moved").limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            return labels
