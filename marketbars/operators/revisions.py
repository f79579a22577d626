"""How signals changed as bars were pulled and corrected.

A symbol's series has one version for each day on which it received rows. Features are
computed once for each version, as for any other series. A signal that several versions in a
row agree on is one span of days; where a span begins, the signal was added, and where
it ends, removed. An entry also needs the market regime, so its spans are those in which
the symbol's own conditions and the regime of its date, as known then, overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.operators.indicators import compute_features
from marketbars.operators.panel import current_panel
from marketbars.operators.signals import entry_flags, regime_is_on, setup_flags, trend_flags

BARS = ["open", "high", "low", "close", "adj_close", "volume", "is_missing_bar"]


def known_rows(panel: DataFrame) -> DataFrame:
    """Stored rows with the day on which they became known; rows without a pull time are known from the first day on."""
    first = panel.agg(F.to_date(F.min("pulled_at_utc"))).scalar()
    return panel.withColumn("known_on", F.coalesce(F.to_date("pulled_at_utc"), first)).where(F.col("known_on").isNotNull())


def panel_versions(known: DataFrame) -> DataFrame:
    """The panel of every symbol as it stood after each day that brought it rows: ``ticker``, ``version`` (from 1), ``known_on``, ``next_on``.

    ``symbol`` tells the series of different versions apart. A row pulled on a later day always wins, so the rows of a key
    hold from their day to the next one's; each is repeated for the versions in between.
    """
    daily = current_panel(known.withColumn("symbol", F.struct("symbol", "known_on")))
    daily = daily.select(F.col("symbol.symbol").alias("ticker"), F.col("symbol.known_on").alias("known_on"), "date", *BARS)
    by_ticker = Window.partitionBy("ticker")
    days = known.select(F.col("symbol").alias("ticker"), "known_on").distinct()
    days = days.select("*", F.row_number().over(by_ticker.orderBy("known_on")).alias("version"), F.count(F.lit(1)).over(by_ticker).alias("_last"))
    numbered = daily.join(days, ["ticker", "known_on"])
    until = F.coalesce(F.lead("version").over(Window.partitionBy("ticker", "date").orderBy("version")) - 1, F.col("_last"))
    rows = numbered.withColumn("_until", until).select("ticker", "date", *BARS, F.explode(F.sequence("version", "_until")).alias("version"))
    dated = days.select("ticker", "version", "known_on", F.lead("known_on").over(by_ticker.orderBy("known_on")).alias("next_on"))
    return rows.join(dated, ["ticker", "version"]).withColumn("symbol", F.concat_ws(" ", "version", "ticker"))


def spans(present: DataFrame) -> DataFrame:
    """Runs of consecutive versions that have a ``ticker`` and ``date``: from which day, and to which (null if it still holds)."""
    w = Window.partitionBy("ticker", "date").orderBy("version")
    runs = present.select("ticker", "date", "known_on", "next_on", (F.col("version") - F.row_number().over(w)).alias("_run"))
    ends = F.max(F.struct("known_on", "next_on"))["next_on"]
    return runs.groupBy("ticker", "date", "_run").agg(F.min("known_on").alias("from_day"), ends.alias("to_day")).drop("_run")


def signal_revisions(panel: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """Each setup and entry that a day's pulls added or removed, and whether a bar of its date was known before."""
    cfg = cfg or StrategyConfig()
    known = known_rows(panel)
    features = compute_features(panel_versions(known), need={"sma200", "sma50", "ema20", "rsi14"})
    # Every condition of an entry but the regime, which has versions of its own.
    flagged = entry_flags(setup_flags(trend_flags(features.withColumn("regime_on", F.lit(True))), cfg), cfg)
    at = ["ticker", "date", "version", "known_on", "next_on"]
    is_benchmark = F.col("ticker") == cfg.benchmark_symbol
    flagged = flagged.select(*at, "is_setup", "is_entry", (is_benchmark & regime_is_on()).alias("regime_on"))
    flagged = flagged.where(F.col("is_setup") | F.col("is_entry") | F.col("regime_on")).checkpoint(eager=True)

    setups = spans(flagged.where("is_setup")).withColumn("signal", F.lit("setup"))
    regime = spans(flagged.where("regime_on")).select("date", F.col("from_day").alias("_on"), F.col("to_day").alias("_off"))
    entries = spans(flagged.where("is_entry")).join(regime, "date").select(
        "ticker", "date", F.greatest("from_day", "_on").alias("from_day"), F.least("to_day", "_off").alias("to_day"), F.lit("entry").alias("signal")
    )
    held = setups.unionByName(entries.where("to_day is null or from_day < to_day"))
    changes = F.array(F.struct(F.col("from_day").alias("known_on"), F.lit("added").alias("change")), F.struct(F.col("to_day").alias("known_on"), F.lit("removed").alias("change")))
    revisions = held.select(F.col("ticker").alias("symbol"), "date", "signal", F.inline(changes)).where("known_on is not null")
    bars = known.where(~F.col("is_missing_bar")).groupBy("symbol", "date").agg(F.min("known_on").alias("_first"))
    before = F.coalesce(F.col("_first") < F.col("known_on"), F.lit(False))
    return revisions.join(bars, ["symbol", "date"], "left").select("symbol", "date", "signal", "known_on", "change", before.alias("bar_known_before"))
