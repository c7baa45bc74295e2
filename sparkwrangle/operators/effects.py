"""Least squares with one effect for each label of two columns and one slope, on grouped sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.session import materialize

TOLERANCE = 1e-24


def fit_effects(df: DataFrame, first: str, second: str, slope: str, value: str, target: str = "fitted") -> DataFrame:
    """Add the fitted value of: value ~ effect of ``first`` + effect of ``second`` + slope * ``slope``.

    The fit minimises the sum of squared errors over all rows where value and slope are not NULL;
    NULL labels are labels of their own. Other rows get a fitted value if their two labels occur
    together among these and slope is known, else NULL.

    Rows are reduced to sums per pair of labels first. Effects that explain the value, and those
    that explain the slope's column, are found by conjugate gradients over the labels of ``second``:
    the effects of ``first`` follow from them. What the effects leave of the two columns gives the slope.
    Every step is a join and two aggregates of the grouped sums; only single numbers reach the driver.
    """
    known = df.where(F.col(value).isNotNull() & F.col(slope).isNotNull())
    x, y = F.col(slope).cast("double"), F.col(value).cast("double")
    labels = [F.struct(first).alias("_a"), F.struct(second).alias("_b")]  # structs, as NULLs inside them are equal
    cells = materialize(known.groupBy(*labels).agg(
        F.count("*").cast("double").alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        (F.var_pop(x) * F.count("*")).alias("xx"), (F.covar_pop(x, y) * F.count("*")).alias("xy")), "cells")
    both = ("x", "y")

    def centred_sums(values: DataFrame, names: dict[str, str]) -> DataFrame:
        """Sums per second label of the cells' values, less the mean of their first label."""
        means = values.groupBy("_a").agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"_{c}") for c in names])
        return values.join(means, "_a").groupBy("_b").agg(
            *[F.sum(F.col("n") * (F.col(c) - F.col(f"_{c}"))).alias(name) for c, name in names.items()])

    weights = cells.groupBy("_b").agg(F.sum("n").alias("weight"))
    state = materialize(centred_sums(cells, {k: f"rest_{k}" for k in both}).join(weights, "_b").select(
        "_b", "weight", *[F.lit(0.0).alias(f"effect_{k}") for k in both], *[f"rest_{k}" for k in both],
        *[(F.col(f"rest_{k}") / F.col("weight")).alias(f"step_{k}") for k in both]), "effects")

    def left(state: DataFrame) -> dict[str, float]:
        row = state.agg(*[F.sum(F.col(f"rest_{k}") ** 2 / F.col("weight")).alias(k) for k in both]).first()
        return {k: row[k] or 0.0 for k in both}

    begin = error = left(state)
    for _ in range(weights.count()):  # conjugate gradients need no more steps than there are labels
        if all(error[k] <= TOLERANCE * begin[k] for k in both):
            break
        moved = centred_sums(cells.join(state.select("_b", *[f"step_{k}" for k in both]), "_b"),
                             {f"step_{k}": f"moved_{k}" for k in both})
        moved = materialize(state.join(moved, "_b"), "effects")
        bend = moved.agg(*[F.sum(F.col(f"step_{k}") * F.col(f"moved_{k}")).alias(k) for k in both]).first()
        size = {k: error[k] / bend[k] if error[k] > TOLERANCE * begin[k] and bend[k] > 0 else 0.0 for k in both}
        moved = moved.select("_b", "weight", *[f"step_{k}" for k in both],
                             *[(F.col(f"effect_{k}") + size[k] * F.col(f"step_{k}")).alias(f"effect_{k}") for k in both],
                             *[(F.col(f"rest_{k}") - size[k] * F.col(f"moved_{k}")).alias(f"rest_{k}") for k in both])
        before, error = error, left(moved)
        turn = {k: error[k] / before[k] if before[k] > 0 and size[k] else 0.0 for k in both}
        state = materialize(moved.select(
            "_b", "weight", *[f"effect_{k}" for k in both], *[f"rest_{k}" for k in both],
            *[(F.col(f"rest_{k}") / F.col("weight") + turn[k] * F.col(f"step_{k}")).alias(f"step_{k}") for k in both]), "effects")

    cells = cells.join(state.select("_b", *[f"effect_{k}" for k in both]), "_b")
    means = cells.groupBy("_a").agg(*[(F.sum(F.col("n") * (F.col(k) - F.col(f"effect_{k}"))) / F.sum("n")).alias(f"base_{k}")
                                      for k in both])
    fits = materialize(cells.join(means, "_a").select(
        "_a", "_b", "n", "x", "y", "xx", "xy", *[(F.col(f"base_{k}") + F.col(f"effect_{k}")).alias(f"fit_{k}") for k in both]), "fits")
    rest_x, rest_y = F.col("x") - F.col("fit_x"), F.col("y") - F.col("fit_y")
    spread, shared, scale = fits.agg(F.sum(F.col("xx") + F.col("n") * rest_x**2), F.sum(F.col("xy") + F.col("n") * rest_x * rest_y),
                                     F.sum(F.col("xx") + F.col("n") * F.col("x") ** 2)).first()
    # A column that the effects explain wholly adds nothing.
    rate = shared / spread if spread and spread > 1e-18 * scale else 0.0
    keyed = df.withColumns({"_a": F.struct(first), "_b": F.struct(second)})
    return keyed.join(fits.select("_a", "_b", "fit_x", "fit_y"), ["_a", "_b"], "left").withColumn(
        target, F.col("fit_y") + F.lit(rate) * (x - F.col("fit_x"))).select(*df.columns, target)
