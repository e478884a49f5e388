"""Quantiles of any range of days from one stored summary per group and day.

A summary is a KLL sketch: a sample of the day's values whose size hardly
grows with them.  Sketches merge, so the days' rows need not be read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch size.  The share of values below a quantile is off by about 0.1 %; 2048 would double that.
SKETCH_K = 4096


def daily_summaries(values: DataFrame) -> DataFrame:
    """One row per group and dt of ``values`` (group, dt, value): n_values and their sketch."""
    return values.groupBy("group", "dt").agg(F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_K)).alias("sketch"))


def _merged(summaries: DataFrame, by: list[str], shares: Sequence[float], *more) -> DataFrame:
    merged = summaries.groupBy(*by).agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"), *more)
    return merged.withColumn("quantiles", F.array(*[F.kll_sketch_get_quantile_double("sketch", F.lit(float(s))) for s in shares])).drop("sketch")


def range_quantiles(summaries: DataFrame, first, last, shares: Sequence[float]) -> DataFrame:
    """Per group, n_values and the quantiles at ``shares`` of the days from ``first`` to ``last``."""
    return _merged(summaries.where(F.col("dt").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), ["group"], shares)


def moving_quantiles(summaries: DataFrame, days: int, shares: Sequence[float]) -> DataFrame:
    """Per group and dt with values, n_values and the quantiles of the ``days`` days that end with dt."""
    spread = summaries.select("group", "n_values", "sketch", F.posexplode(F.sequence("dt", F.date_add("dt", days - 1))).alias("ago", "dt"))
    return _merged(spread, ["group", "dt"], shares, F.min("ago").alias("ago")).where("ago = 0").drop("ago")
