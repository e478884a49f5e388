"""Lasting shifts in the level of a measured value.

Values are summed per time first.  Running sums over these, kept with each
time, give the mean of any stretch from its two ends.  Every round finds the
best split of each open stretch with one partial aggregate, so a program
with a large share of all values is never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.operators.joins import join_facts

#: Times per block of the running sums.
BLOCK_SECONDS = 86_400


def _running_sums(times: DataFrame) -> DataFrame:
    """From (group, at, n, s) to (group, at, after, cn, cs): the next time, and values and their sum up to and including ``at``."""
    times = times.withColumn("_blk", F.floor(F.col("at") / BLOCK_SECONDS))
    blocks = times.groupBy("group", "_blk").agg(F.sum("n").alias("bn"), F.sum("s").alias("bs"), F.min("at").alias("first"))
    order = Window.partitionBy("group").orderBy("_blk")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    beside = blocks.select("group", "_blk", F.lead("first").over(order).alias("next"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("bn", "bs")])
    inside = Window.partitionBy("group", "_blk").orderBy("at")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (times.withColumns({"cn": F.sum("n").over(so_far), "cs": F.sum("s").over(so_far), "after": F.lead("at").over(inside)})
            .join(beside, ["group", "_blk"])
            .select("group", "at", F.coalesce("after", "next").alias("after"), (F.col("cn") + F.col("bn")).alias("cn"), (F.col("cs") + F.col("bs")).alias("cs")))


def change_points(values: DataFrame, least: int = 5) -> DataFrame:
    """Split each group's values over time where their mean shifts.

    ``values`` has the columns group, at (seconds) and value, none of them
    null.  A stretch of values, at first all of a group, is split between two
    times if that lowers the sum of squared deviations from the mean by more
    than 2 * V * ln(n), with n the number and V the variance of the group's
    values; the best split is made, the earliest of equals, and both parts
    are split likewise.  Each part keeps ``least`` values or more.

    Returns group, at (the first time after the split), mean_before and
    mean_after (of the final stretches on either side).
    """
    limit = 2 * F.var_pop("value") * F.log(F.count("*"))
    groups = values.groupBy("group").agg(F.avg("value").alias("mean"), limit.alias("limit"), F.count("*").alias("size"), F.min("at").alias("start")).checkpoint()
    times = values.groupBy("group", "at").agg(F.count("*").alias("n"), F.sum("value").alias("s")).checkpoint()
    # deviations from the group's mean keep the sums small and their differences exact
    centred = join_facts(times, groups, ["group"], "size").withColumn("s", F.col("s") - F.col("n") * F.col("mean"))
    sums = _running_sums(centred.select("group", "at", "n", "s")).checkpoint()
    rows = join_facts(sums, groups.select("group", "start", "size"), ["group"], "size")

    # a stretch: its first time, and the running sums before it (n0, s0) and at its end (n1, s1)
    stretch = ["group", "limit", "start", "n0", "s0", "n1", "s1"]
    ends = sums.groupBy("group").agg(F.max("cn").alias("n1"), F.max_by("cs", "cn").alias("s1"))
    open_ = groups.where("limit > 0").join(ends, "group").withColumns({"n0": F.lit(0).cast("long"), "s0": F.lit(0.0)}).select(*stretch).checkpoint()
    done = open_.limit(0)
    left, right = F.col("cn") - F.col("n0"), F.nullif(F.col("n1") - F.col("cn"), F.lit(0))
    shift = (F.col("cs") - F.col("s0")) / left - (F.col("s1") - F.col("cs")) / right
    gain = shift * shift * left * right / (left + right)
    size = (F.col("n1") - F.col("n0")).alias("size")
    # gains that differ by rounding only count as equal
    choice = F.max(F.struct(F.round(F.col("gain") / F.col("limit"), 9).alias("gain"), (-F.col("at")).alias("earlier"), "after", "cn", "cs")).alias("best")
    while not open_.isEmpty():
        inside = join_facts(rows, open_.select("*", size), ["group", "start"], "size").where((left >= least) & (right >= least))
        best = inside.withColumn("gain", gain).where("gain > limit").groupBy("group", "start").agg(choice)
        tried = open_.join(best, ["group", "start"], "left").checkpoint()
        done = done.union(tried.where("best is null").select(*stretch))
        split = tried.where("best is not null")
        cut = join_facts(rows, split.select("group", "start", F.col("best.after").alias("head"), size), ["group", "start"], "size")
        rows = cut.withColumn("start", F.when(F.col("at") >= F.col("head"), F.col("head")).otherwise(F.col("start"))).drop("head").checkpoint()
        open_ = (split.select("group", "limit", "start", "n0", "s0", F.col("best.cn").alias("n1"), F.col("best.cs").alias("s1"))
                 .union(split.select("group", "limit", "best.after", "best.cn", "best.cs", "n1", "s1"))).checkpoint()
    means = done.join(groups.select("group", "mean"), "group").select(
        "group", F.col("start").alias("at"), (F.col("mean") + (F.col("s1") - F.col("s0")) / (F.col("n1") - F.col("n0"))).alias("mean_after"))
    before = F.lag("mean_after").over(Window.partitionBy("group").orderBy("at"))
    return means.withColumn("mean_before", before).where("mean_before is not null").select("group", "at", "mean_before", "mean_after")
