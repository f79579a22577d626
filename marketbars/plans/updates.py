"""Bring all layers up to date after ingestion runs landed, or were taken back.

A :class:`Layout` folder holds, each partitioned by groups of symbols: the last read row of
every key (``keyed``), the cleaned panel, the features and the signals. A state log says which
runs these layers reflect, on which calendar and on which market regime they stand.

An update recomputes only what depends on the runs that differ from the state: the groups of
their symbols, or every group where a session joined or left the calendar, as each symbol then
gains or loses a gap row. Signals of every symbol follow a change of the regime. Other
partitions keep their files.

The state is logged last, and every step gives the same result when it is repeated. So
after a stop the next update does the same work again, and none is lost or counted twice.

Every partition has a row without a date, which :func:`read_updated` leaves out, so that it is
also replaced when none of its symbols is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.config import ChainConfig
from marketbars.functions.text import normalize_symbol
from marketbars.operators import quality as Q
from marketbars.operators.calendar import observed_calendar
from marketbars.operators.indicators import feature_layer
from marketbars.operators.signals import apply_regime, entry_flags, rate_of_change, regime_table, setup_flags, trend_flags
from marketbars.plans.stages import NORMALIZED_SCHEMA, Layout
from marketbars.plans.storage_jobs import committed_runs, ingest_runs
from marketbars.session import checkpoint_root, run_folder
from marketbars.sources.layers import SYMBOL_GROUP, layer_exists, read_layer, read_stored, replace_partitions, symbol_group
from marketbars.sources.reports import new_run_id, utc_now_iso, write_report
from marketbars.sources.tables import read_table

STATE = "update long, runs array<long>, calendar string, regime string, finished_at string"
WITHDRAWALS = "run_id long, withdrawn boolean, at string"


@dataclass(frozen=True)
class State:
    """What the layers reflect: the number of the last update, its runs, and digests of calendar and regime."""

    update: int = 0
    runs: frozenset[int | None] = frozenset()
    calendar: str = ""
    regime: str = ""


def current_state(spark: SparkSession, layout: Layout) -> State:
    path = layout.path("state")
    if not layer_exists(spark, path):
        return State()
    last = spark.read.schema(STATE).json(path).orderBy(F.desc("update")).first()
    return State(last["update"], frozenset(last["runs"]), last["calendar"], last["regime"]) if last else State()


def withdrawn_runs(spark: SparkSession, layout: Layout) -> set[int]:
    """Runs whose last entry in the log of withdrawals takes them back."""
    path = layout.path("withdrawals")
    if not layer_exists(spark, path):
        return set()
    last = spark.read.schema(WITHDRAWALS).json(path).groupBy("run_id").agg(F.max_by("withdrawn", "at").alias("withdrawn"))
    return {r.run_id for r in last.where("withdrawn").collect()}


def mark_run(spark: SparkSession, layout: Layout, run_id: int, withdrawn: bool) -> None:
    """Log that a run is to be left out of every layer from now on, or to be taken in again."""
    if (run_id in withdrawn_runs(spark, layout)) != withdrawn:
        now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        entry = spark.range(1).select(F.lit(run_id).cast("long").alias("run_id"), F.lit(withdrawn).alias("withdrawn"), now.alias("at"))
        entry.coalesce(1).write.mode("append").json(layout.path("withdrawals"))


def read_updated(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The layer ``name`` (``keyed``, ``cleaned``, ``features`` or ``signals``)."""
    return read_stored(spark, layout.path(name), [SYMBOL_GROUP]).where(F.col("date").isNotNull())


def _of_runs(rows: DataFrame, runs: set[int | None]) -> DataFrame:
    """Rows of these runs; the run null is that of rows without a request."""
    known = F.col("run_id").isin([r for r in runs if r is not None])
    return rows.where(known | F.col("run_id").isNull() if None in runs else known)


def _groups(*frames: DataFrame) -> list[str]:
    """The groups of all symbols in ``frames``: ``SYMBOL_GROUPS`` names at most, however many symbols there are."""
    parts = [df.select(symbol_group().alias(SYMBOL_GROUP)) for df in frames]
    return sorted(r[SYMBOL_GROUP] for r in reduce(DataFrame.union, parts).distinct().collect())


def _within(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of the symbols in these groups; of a stored layer, only their partitions are read."""
    grouped = rows if SYMBOL_GROUP in rows.columns else rows.withColumn(SYMBOL_GROUP, symbol_group())
    return grouped.where(F.col(SYMBOL_GROUP).isin(groups)).drop(SYMBOL_GROUP)


def _digest(rows: DataFrame) -> str:
    """A digest of a table of one row for each session, whatever the order of its rows."""
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{n}:{total or 0}"


class _Update:
    """One pass over the layers; ``affected`` grows from step to step."""

    def __init__(self, spark: SparkSession, layout: Layout, number: int) -> None:
        self.spark, self.layout, self.number = spark, layout, number
        self.run = new_run_id()

    def replace(self, name: str, rows: DataFrame, groups: list[str], counts: dict[str, Column], rewrites_input: bool = False) -> None:
        """Replace the partitions of ``groups``, and report what they hold now."""
        without_date = self.spark.createDataFrame([(g,) for g in groups], f"{SYMBOL_GROUP} string")
        rows = rows.withColumn(SYMBOL_GROUP, symbol_group()).unionByName(without_date, allowMissingColumns=True)
        replace_partitions(rows, self.layout.path(name), [SYMBOL_GROUP], rewrites_input=rewrites_input)
        written = _within(read_updated(self.spark, self.layout, name), groups)
        report = written.agg(F.count_distinct("symbol").alias("symbols"), F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in counts.items()])
        stamp = {"update": F.lit(self.number), "created_at_utc": F.lit(utc_now_iso())}
        write_report(report.withColumns(stamp), self.layout.reports, self.run, name)


KEYED = [*Q.PAYLOAD, "symbol", "date", "file_name", "row_no", "row_id"]


def update_layers(spark: SparkSession, requests: DataFrame, layout: Layout, cfg: ChainConfig | None = None) -> bool:
    """Make the layers reflect all ingested runs that are not withdrawn; False if they do already.

    ``requests`` tells which symbols each run asked for.
    """
    cfg = cfg or ChainConfig()
    checkpoint_root(spark)
    state = current_state(spark, layout)
    runs = committed_runs(spark, layout.path("ingested")) - withdrawn_runs(spark, layout)
    added, removed = runs - state.runs, state.runs - runs
    if not added and not removed:
        return False
    update = _Update(spark, layout, state.update + 1)
    ingested = read_layer(spark, layout.path("ingested/data"), NORMALIZED_SCHEMA, ["run_id"]).withColumn("run_id", F.col("run_id").cast("long"))
    asked = requests.select("run_id", normalize_symbol("symbol").alias("symbol")).where(F.col("symbol").isNotNull())
    requested = _of_runs(asked, runs | {None}).select("symbol").distinct()
    changed = added | removed
    touched = _groups(_of_runs(ingested, changed), _of_runs(asked, changed))

    # Added rows compete with the last read ones. Rows taken back may have hidden others: then all are read again.
    rows = _within(_of_runs(ingested, runs if removed else added), touched).select(KEYED)
    from_stored = not removed and state.update > 0
    if from_stored:
        rows = rows.unionByName(_within(read_updated(spark, layout, "keyed"), touched).select(KEYED))
    last = Q.last_read_per_key(rows, keep_order=True).drop("versions")
    update.replace("keyed", last, touched, {"invalid_rows": F.count_if(F.col("failed_rule").isNotNull())}, rewrites_input=from_stored)

    valid = read_updated(spark, layout, "keyed").where(F.col("failed_rule").isNull())
    calendar = observed_calendar(valid).checkpoint(eager=True)
    on_calendar = _digest(calendar.select("date"))
    every = sorted({*_groups(requested), *touched})
    affected = touched if on_calendar == state.calendar else every
    bars = Q.with_returns(_within(valid, affected), cfg.clean.outlier_return_threshold)
    cleaned = Q.align(bars, _within(requested, affected), calendar)
    update.replace("cleaned", cleaned, affected, {"missing_bar_rows": F.count_if("is_missing_bar"), "outlier_rows": F.count_if("is_outlier_jump")})

    panel = _within(read_updated(spark, layout, "cleaned"), affected)
    update.replace("features", feature_layer(panel, cfg.indicators), affected, {"indicator_ready_rows": F.count_if("indicator_ready")})

    features = read_updated(spark, layout, "features")
    regime = regime_table(features.where(F.col("symbol") == cfg.regime.benchmark_symbol)).checkpoint(eager=True)
    in_regime = _digest(regime)
    if in_regime != state.regime:
        affected = every
    # The regime has one row for each session, so it stays small whatever the number of symbols.
    trends = trend_flags(apply_regime(_within(features, affected), F.broadcast(regime), cfg.regime.benchmark_symbol))
    signals = rate_of_change(entry_flags(setup_flags(trends, cfg.strategy), cfg.strategy), cfg.strategy.roc_period)
    flags = {f"{name}_rows": F.count_if(name) for name in ("regime_on", "trend_eligible", "is_setup", "is_entry")}
    update.replace("signals", signals, affected, flags)

    entry = (update.number, sorted(runs, key=lambda r: (r is None, r)), on_calendar, in_regime, utc_now_iso())
    spark.createDataFrame([entry], STATE).coalesce(1).write.mode("append").json(layout.path("state"))
    return True


def take_in(spark: SparkSession, bars: DataFrame, requests: DataFrame, layout: Layout, cfg: ChainConfig | None = None) -> bool:
    """Ingest the landed runs that are new, and bring all layers up to date."""
    ingest_runs(spark, bars, requests, layout.path("ingested"), cfg.ingest if cfg else None)
    return update_layers(spark, requests, layout, cfg)


def _greatest_run(requests: DataFrame) -> int | None:
    return requests.agg(F.max("run_id")).first()[0]


def nightly_update(spark: SparkSession, tables_dir: str, new_run: int | None = None) -> DataFrame:
    """Load all runs before ``new_run`` (by default the last one), then take in the rest as a nightly job does.

    Returns each symbol's latest bar with its indicators and signals, from the updated layers.
    """
    layout = Layout(run_folder(spark, "nightly_update"))
    bars, requests = read_table(spark, tables_dir, "feed_bars"), read_table(spark, tables_dir, "feed_requests")
    new_run = _greatest_run(requests) if new_run is None else new_run
    later = F.coalesce(F.col("run_id") >= F.lit(new_run), F.lit(False))
    take_in(spark, bars.join(requests.where(later), "request_id", "left_anti"), requests.where(~later), layout)
    take_in(spark, bars, requests, layout)
    state = ["adj_close", "ema20", "rsi14", "regime_on", "trend_eligible", "is_setup", "is_entry"]
    real = read_updated(spark, layout, "signals").where(~F.col("is_missing_bar"))
    latest = real.groupBy("symbol").agg(F.max("date").alias("date"), F.max_by(F.struct(*state), "date").alias("s"))
    return latest.select("symbol", "date", "s.*")


BAR_VALUES = ["is_missing_bar", "open", "high", "low", "close", "adj_close", "volume"]


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose cleaned rows differ, with the kind of ``change`` and the adjusted close on both sides."""
    old, new = (df.select("symbol", "date", F.struct(*BAR_VALUES).alias(side)) for df, side in ((before, "old"), (after, "new")))
    both = old.join(new, ["symbol", "date"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = (
        F.when(F.col("new").isNull(), "dropped")
        .when(F.col("old").isNull(), "new")
        .when(F.col("new.is_missing_bar") & ~F.col("old.is_missing_bar"), "emptied")
        .when(F.col("old.is_missing_bar") & ~F.col("new.is_missing_bar"), "filled")
        .otherwise("reverted")
    )
    return both.select("symbol", "date", change.alias("change"), F.col("old.adj_close").alias("old_adj_close"), F.col("new.adj_close").alias("new_adj_close"))


def withdraw_run(spark: SparkSession, tables_dir: str, bad_run: int | None = None) -> DataFrame:
    """Load all runs, take ``bad_run`` (by default the last one) back out, and list what that changes in the cleaned bars."""
    layout = Layout(run_folder(spark, "withdraw_run"))
    bars, requests = read_table(spark, tables_dir, "feed_bars"), read_table(spark, tables_dir, "feed_requests")
    take_in(spark, bars, requests, layout)
    before = read_updated(spark, layout, "cleaned").select("symbol", "date", *BAR_VALUES).checkpoint(eager=True)
    bad_run = _greatest_run(requests) if bad_run is None else bad_run
    if bad_run is not None:
        mark_run(spark, layout, bad_run, withdrawn=True)
        update_layers(spark, requests, layout)
    return panel_changes(before, read_updated(spark, layout, "cleaned"))
