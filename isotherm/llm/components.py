"""Connected components of a table of links, by minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b): the smallest id reachable over the links.

    Each round takes the smallest label among an id's neighbours and then the label of that label,
    so the number of rounds grows with the logarithm of a component's diameter. Labels are combined
    before they are shuffled, and every round is written to the checkpoint folder.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select("id", F.least("id", "least").alias("label")))
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("label").alias("near"))
        )
        own = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("label").alias("further"))
        moved = materialize(own.join(jump, "next").select("id", F.col("further").alias("label"), (F.col("further") != own.label).alias("changed")))
        labels = moved.select("id", "label")
        if not moved.filter("changed").limit(1).count():
            return labels.select("id", F.col("label").alias("component_id"))
