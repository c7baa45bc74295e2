"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.session import materialize


def smallest_linked(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (two columns), the smallest id it is linked to through any chain: (id, smallest).

    Each step takes the smallest label among an id's neighbours and then that label's own label, so
    chains shorten by half. Labels are written after each step. Links with a NULL end are ignored.
    """
    one, other = (F.col(c) for c in links.columns)
    known = links.where(one.isNotNull() & other.isNotNull())
    both = materialize(known.select(one.alias("id"), other.alias("near")).union(known.select(other, one))
                       .union(known.select(one, one)).union(known.select(other, other)).distinct(), "links")
    labels = materialize(both.groupBy("id").agg(F.min("near").alias("smallest")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "near"), "near").groupBy("id").agg(F.min("smallest").alias("label"))
        ahead = labels.select(F.col("id").alias("label"), F.col("smallest").alias("beyond"))
        step = materialize(near.join(ahead, "label").join(labels, "id").select(
            "id", F.least("label", "beyond").alias("smallest"), (F.least("label", "beyond") < F.col("smallest")).alias("moved")), "labels")
        labels = step.select("id", "smallest")
        if step.where("moved").isEmpty():
            return labels
