"""Adjusted closes of several ingestion runs on one basis.

The vendor's adjusted feed is rebased with every dividend and split, so each run has
factors of its own time. Where two runs of a symbol share dates, the ratio of their
factors tells the step between them, and the newest run sets the basis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.ratios import is_finite
from marketbars.functions.versions import nulls_lose, pick_max


def run_factors(ingested: DataFrame) -> DataFrame:
    """``factor`` of each symbol, run and date that has an adjusted close of the adjusted feed."""
    sound = F.col("from_adjusted_feed") & is_finite(F.col("close")) & is_finite(F.col("adj_close")) & (F.col("close") > 0) & (F.col("adj_close") > 0)
    rows = ingested.where(sound).withColumn("factor", F.col("adj_close") / F.col("close"))
    order = nulls_lose("pulled_at_utc") + [F.col(c) for c in ("file_name", "row_no", "row_id")]
    return pick_max(rows, ["symbol", "run_id", "date"], order, ["factor"])


def run_scales(factors: DataFrame) -> DataFrame:
    """``scale`` of each symbol's run: the product of the steps from it to the symbol's newest run.

    A step is the median ratio over the dates that both runs have, and 1 if there are none.
    """
    in_order = Window.partitionBy("symbol").orderBy("run_id")
    runs = factors.select("symbol", "run_id").distinct().withColumn("next_run", F.lead("run_id").over(in_order))
    later = factors.select("symbol", F.col("run_id").alias("next_run"), "date", F.col("factor").alias("next_factor"))
    shared = factors.join(runs, ["symbol", "run_id"]).join(later, ["symbol", "next_run", "date"])
    steps = shared.groupBy("symbol", "run_id").agg(F.median(F.col("next_factor") / F.col("factor")).alias("step"))
    stepped = runs.join(steps, ["symbol", "run_id"], "left").withColumn("step", F.coalesce("step", F.lit(1.0)))
    to_newest = F.collect_list("step").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    return stepped.select("symbol", "run_id", F.aggregate(to_newest, F.lit(1.0), lambda a, b: a * b).alias("scale"))


def rebased(ingested: DataFrame) -> DataFrame:
    """Each row of ``ingested`` with the ``factor`` of its date on the newest run's basis, and its ``rebased_close``.

    A date takes the factor of the newest run that has one, else that of the nearest earlier date, else of the nearest later one, else 1.
    """
    factors = run_factors(ingested)
    scaled = factors.join(run_scales(factors), ["symbol", "run_id"]).withColumn("factor", F.col("factor") * F.col("scale"))
    per_date = scaled.groupBy("symbol", "date").agg(F.max_by("factor", "run_id").alias("factor"))
    dates = ingested.select("symbol", "date").distinct().join(per_date, ["symbol", "date"], "left")
    w = Window.partitionBy("symbol").orderBy("date")
    earlier = F.last("factor", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first("factor", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    filled = dates.select("symbol", "date", F.coalesce(earlier, later, F.lit(1.0)).alias("factor"))
    return ingested.join(filled, ["symbol", "date"]).withColumn("rebased_close", F.col("close") * F.col("factor"))
