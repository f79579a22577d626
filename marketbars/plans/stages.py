"""Stage runners: the only code that reads layers, writes them and runs eager checks.

Each stage takes the folders of a :class:`Layout`, runs its lazy operator chain
and writes the result with the sinks of :mod:`marketbars.sources.layers`,
plus a JSON report under ``reports/<run_id>/``. Stages recompute each symbol's
full history, so a replacing write always holds every row of the partitions
it touches, and re-running a stage after a stop gives the same layer.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.config import CleanConfig, IndicatorConfig, IngestConfig, RegimeConfig, StrategyConfig, TrendConfig
from marketbars.functions.text import normalize_symbol
from marketbars.functions.versions import nulls_lose, pick_max
from marketbars.operators import ingest as I
from marketbars.operators import quality as Q
from marketbars.operators import universe as U
from marketbars.operators.indicators import FEATURE_COLUMNS, feature_layer
from marketbars.operators.panel import current_panel
from marketbars.operators.signals import apply_regime, entry_flags, rate_of_change, regime_table, setup_flags, trend_flags
from marketbars.session import checkpoint_root
from marketbars.sources.layers import (
    SYMBOL_GROUP,
    append_layer,
    layer_exists,
    read_layer,
    read_stored,
    rebalanced,
    replace_partitions,
    stored_columns,
    with_date_parts,
)
from marketbars.sources.reports import new_run_id, utc_now_iso, write_report
from marketbars.sources.tables import FEED_BARS, FEED_REQUESTS, PANEL_BARS, require_columns
from marketbars.sources.ticker_lists import read_list_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Folders of every layer below one base folder, each stage with its own path."""

    base: str
    partition_cols: tuple[str, ...] = ("symbol",)

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw/daily")

    @property
    def normalized(self) -> str:
        return self.path("normalized/daily")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine/daily")

    @property
    def cleaned(self) -> str:
        return self.path("cleaned/daily")

    @property
    def features(self) -> str:
        return self.path("features/daily")

    @property
    def regime(self) -> str:
        return self.path("signals/regime")

    @property
    def trend(self) -> str:
        return self.path("signals/trend")

    @property
    def reports(self) -> str:
        return self.path("reports")


@dataclass
class StageResult:
    """What a stage did: its run id, the layer it wrote, its report and counts."""

    run_id: str
    output: str
    report: str | None
    counts: dict = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)


def _wanted(symbols) -> DataFrame | list[str] | None:
    """The requested symbols, normalized: all (None), a frame, or a list that partitions are pruned by."""
    if symbols is None:
        return None
    if isinstance(symbols, DataFrame):
        return symbols.select(normalize_symbol(symbols.columns[0]).alias("symbol")).distinct()
    cleaned = sorted({s.strip().upper() for s in symbols if s and s.strip()})
    if not cleaned:
        raise ValueError("the symbol list is empty")
    return cleaned


def _only(df: DataFrame, symbols: DataFrame | list[str] | None) -> DataFrame:
    if symbols is None:
        return df
    return df.where(F.col("symbol").isin(symbols)) if isinstance(symbols, list) else df.join(symbols, "symbol", "left_semi")


def _require_stored(spark: SparkSession, path: str, parts: list[str], required: list[str], what: str) -> None:
    """Check the columns that a layer's files have; a layer without files has none to check."""
    columns = stored_columns(spark, path, parts)
    if columns is not None:
        require_columns(columns, required, what)


def _report_counts(written: DataFrame, counts: dict[str, Column], about: dict, path: str, run: str, name: str) -> tuple[str, dict]:
    """Write ``counts`` of each symbol, and of all rows under a null symbol, with the time
    and settings of the run; return the report's path and the counts of all rows."""
    rows = written.rollup("symbol").agg(*[c.alias(k) for k, c in counts.items()])
    stamp = {"run_id": run, "created_at_utc": utc_now_iso(), **about}
    report = write_report(rows.withColumns({k: F.lit(v) for k, v in stamp.items()}), path, run, name)
    total = written.sparkSession.read.schema(rows.schema).json(report).where(F.col("symbol").isNull()).first()
    return report, {k: total[k] if total else 0 for k in counts}


# -- ingestion ---------------------------------------------------------------

NORMALIZED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adjustment_factor", T.DoubleType()),
        T.StructField("adjustment_method", T.StringType()),
        T.StructField("what_to_show", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("pulled_at_utc", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
    ]
)


def ingest_stage(
    spark: SparkSession,
    bars: DataFrame,
    requests: DataFrame,
    layout: Layout,
    cfg: IngestConfig | None = None,
    run_id: str | None = None,
) -> StageResult:
    """Type landed bars, quarantine dropped rows, attach adjusted closes and append the
    raw and normalized layers, then write the run report.

    ``bars`` should be read with a declared schema (see
    :func:`marketbars.sources.tables.read_table`). The arrival order
    ``(file_name, row_no, row_id)`` is stored with every row for keep-last.
    """
    cfg = cfg or IngestConfig()
    require_columns(bars, FEED_BARS.fieldNames(), "landed bars")
    require_columns(requests, FEED_REQUESTS.fieldNames(), "feed requests")
    run = new_run_id(run_id)
    checkpoint_root(spark)
    # Typed rows feed three writes and a report; compute them once.
    typed = I.typed_feed_rows(bars, requests).checkpoint(eager=True)
    parts = list(layout.partition_cols)
    quarantined = typed.where(F.col("drop_reason").isNotNull()).select(
        "row_id", "what_to_show", F.col("drop_reason").alias("reason"), "file_name", F.lit(run).alias("ingest_run")
    )
    append_layer(quarantined, layout.quarantine, [])
    # Both layers hold the same trade rows, so these are sent to their partitions once; the report needs them too.
    trades = rebalanced(I.ingest_typed(typed, cfg, keep_order=True, keep_request=True), parts).checkpoint(eager=True)
    partition = [c for c in parts if c == SYMBOL_GROUP]
    raw = [c for c in typed.columns if c not in ("drop_reason", "landed_pulled_at_utc")]
    append_layer(with_date_parts(trades.select(*raw, *partition)), layout.raw, parts, rebalance=False)
    normalized = trades.select(*NORMALIZED_SCHEMA.fieldNames(), *partition)
    append_layer(normalized, layout.normalized, parts, rebalance=False)
    per_symbol = I.run_symbol_report(normalized, typed, requests, cfg)
    report = write_report(per_symbol, layout.reports, run, "ingestion_symbols")
    # The summaries read the small written report instead of running ingestion again.
    per_symbol = spark.read.schema(per_symbol.schema).json(report)
    failures = per_symbol.where(~F.col("succeeded")).select("run_id", "symbol", F.lit("no trade bars").alias("reason"))
    write_report(failures, layout.reports, run, "ingestion_failures")
    per_run = per_symbol.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if("succeeded").alias("succeeded"),
        F.count_if(~F.col("succeeded")).alias("failed"),
    )
    stamp = {"ingest_run": F.lit(run), "created_at_utc": F.lit(utc_now_iso())}
    runs = write_report(per_run.withColumns(stamp), layout.reports, run, "ingestion_runs")
    names = ["requested", "succeeded", "failed"]
    total = spark.read.schema(per_run.schema).json(runs).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return StageResult(run, layout.normalized, report, total.first().asDict())


# -- cleaning ----------------------------------------------------------------

CLEANED_EXTRA = ["adjustment_factor", "adjustment_method", "daily_return", "is_outlier_jump"]
CLEANED_SCHEMA = T.StructType(
    list(PANEL_BARS.fields)
    + [
        T.StructField("adjustment_factor", T.DoubleType()),
        T.StructField("adjustment_method", T.StringType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("is_outlier_jump", T.BooleanType()),
    ]
)


def normalize_stage(
    spark: SparkSession,
    layout: Layout,
    symbols=None,
    cfg: CleanConfig | None = None,
    run_id: str | None = None,
) -> StageResult:
    """Clean the normalized layer with :func:`write_cleaned`; a missing layer counts as empty."""
    parts = list(layout.partition_cols)
    if layer_exists(spark, layout.normalized):
        _require_stored(spark, layout.normalized, parts, Q.REQUIRED_COLUMNS, "normalized layer")
        layer = read_layer(spark, layout.normalized, NORMALIZED_SCHEMA, parts)
    else:
        layer = spark.createDataFrame([], NORMALIZED_SCHEMA)
    wanted = _wanted(symbols)
    bars = _only(layer, wanted)
    requested = bars.select("symbol").distinct() if wanted is None else wanted
    if isinstance(requested, list):
        requested = spark.createDataFrame([(s,) for s in requested], "symbol string")
    return write_cleaned(bars, requested, layout, cfg, run_id)


def write_cleaned(
    bars: DataFrame, requested: DataFrame, layout: Layout, cfg: CleanConfig | None = None, run_id: str | None = None
) -> StageResult:
    """Clean ingested bars, append the aligned rows to the cleaned layer and write the
    quality report.

    Empty input gives a warning and a report of zeros, not a failure. Each stored row
    carries the run stamp as its ``file_name``, so later version picks order runs by time.
    """
    require_columns(bars, Q.REQUIRED_COLUMNS, "ingested bars")
    run = new_run_id(run_id)
    cleaning = Q.Cleaning(bars, requested, cfg or CleanConfig())
    aligned = cleaning.aligned().select(
        F.xxhash64(F.lit(run), "symbol", "date").alias("panel_row_id"),
        "symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "is_missing_bar",
        "pulled_at_utc", F.lit(f"run={run}").alias("file_name"), F.lit(0).alias("row_no"),
        *CLEANED_EXTRA,
    )
    append_layer(aligned, layout.cleaned, list(layout.partition_cols))
    summary = cleaning.summary()
    warning = F.when(F.col("source_rows") == 0, F.lit("empty input")).alias("warning")
    report = write_report(
        summary.select(F.lit(run).alias("run_id"), F.lit(utc_now_iso()).alias("created_at_utc"), "*", warning),
        layout.reports, run, "normalization_report",
    )
    counts = bars.sparkSession.read.schema(summary.schema).json(report).first().asDict()
    warnings = [] if counts["source_rows"] else ["empty input"]
    if warnings:
        log.warning("no ingested rows for the requested symbols; nothing to clean")
    return StageResult(run, layout.cleaned, report, counts, warnings)


# -- indicators, regime, trend ----------------------------------------------

def indicators_stage(
    spark: SparkSession,
    layout: Layout,
    symbols=None,
    cfg: IndicatorConfig | None = None,
    run_id: str | None = None,
) -> StageResult:
    """Compute features from the cleaned layer with :func:`write_features`."""
    parts = list(layout.partition_cols)
    _require_stored(spark, layout.cleaned, parts, INDICATOR_INPUT, "cleaned layer")
    panel = _only(read_layer(spark, layout.cleaned, CLEANED_SCHEMA, parts), _wanted(symbols))
    return write_features(panel.select(*PANEL_BARS.fieldNames()), layout, cfg, run_id)


INDICATOR_INPUT = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "is_missing_bar"]


def write_features(
    panel: DataFrame, layout: Layout, cfg: IndicatorConfig | None = None, run_id: str | None = None
) -> StageResult:
    """Compute features from the current version of every stored key, replace the symbol
    partitions they touch in the feature layer and write the indicator report.

    Empty input fails, so a broken read never passes for a run without changes.
    """
    cfg = cfg or IndicatorConfig()
    run = new_run_id(run_id)
    spark = panel.sparkSession
    parts = list(layout.partition_cols)
    require_columns(panel, INDICATOR_INPUT, "cleaned rows")
    if panel.isEmpty():
        raise ValueError("no cleaned rows for the requested symbols")
    replace_partitions(feature_layer(current_panel(panel), cfg), layout.features, parts, cfg.write_mode)
    written = _only(read_layer(spark, layout.features, FEATURES_SCHEMA, parts), panel.select("symbol").distinct())
    periods = {k: v for k, v in asdict(cfg).items() if k != "write_mode"}
    counts = {
        "total_rows": F.count(F.lit(1)),
        "indicator_ready_rows": F.count_if("indicator_ready"),
        "first_ready_date": F.min(F.when(F.col("indicator_ready"), F.col("date"))),
    }
    report, total = _report_counts(written, counts, periods, layout.reports, run, "indicators_report")
    return StageResult(run, layout.features, report, total)


_BAR_TYPES = {f.name: f.dataType for f in PANEL_BARS.fields} | {"indicator_ready": T.BooleanType()}
FEATURES_SCHEMA = T.StructType([T.StructField(c, _BAR_TYPES.get(c, T.DoubleType())) for c in FEATURE_COLUMNS])


def _read_versions(spark: SparkSession, path: str, schema: T.StructType | None, parts: list[str]) -> DataFrame:
    """A layer with the source file and row position of every row (``_f``, ``_r``)."""
    layer = read_layer(spark, path, schema, parts) if schema is not None else read_stored(spark, path, parts)
    return layer.select("*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r"))


def _latest_rows(df: DataFrame, input_mode: str) -> DataFrame:
    """One row per key: latest pull (null loses), ties to the last file and row read.

    Only a layer written in append mode has several rows of a key to pick from. ``df``
    needs the ``_f`` and ``_r`` columns of :func:`_read_versions`.
    """
    if input_mode != "append":
        return df.drop("_f", "_r")
    order = nulls_lose("pulled_at_utc") + [F.col("_f"), F.col("_r")]
    keep = [c for c in df.columns if c not in ("symbol", "date", "_f", "_r")]
    return pick_max(df, ["symbol", "date"], order, keep)


def regime_stage(
    spark: SparkSession,
    layout: Layout,
    symbols,
    cfg: RegimeConfig | None = None,
    run_id: str | None = None,
) -> StageResult:
    """Annotate the requested symbols' features with the benchmark regime and replace
    their partitions of the regime layer. Fails when the benchmark has no rows."""
    cfg = cfg or RegimeConfig()
    run = new_run_id(run_id)
    wanted = _wanted(symbols)
    parts = list(layout.partition_cols)
    _require_stored(spark, layout.features, parts, ["symbol", "date", "adj_close", "sma200"], "feature layer")
    features = _read_versions(spark, layout.features, FEATURES_SCHEMA, parts)
    bench = _latest_rows(features.where(F.col("symbol") == cfg.benchmark_symbol), cfg.input_mode)
    regime = regime_table(bench)
    if regime.isEmpty():
        raise ValueError(f"benchmark {cfg.benchmark_symbol} has no feature rows")
    targets = _latest_rows(_only(features, wanted), cfg.input_mode)
    annotated = apply_regime(targets, regime, cfg.benchmark_symbol)
    replace_partitions(annotated, layout.regime, parts, cfg.write_mode)
    written = _only(read_stored(spark, layout.regime, list(layout.partition_cols)), wanted)
    counts = {
        "total_rows": F.count(F.lit(1)),
        "regime_known_rows": F.count_if("regime_known"),
        "regime_on_rows": F.count_if("regime_on"),
    }
    about = {"benchmark_symbol": cfg.benchmark_symbol}
    report, total = _report_counts(written, counts, about, layout.reports, run, "regime_report")
    return StageResult(run, layout.regime, report, total)


def trend_stage(
    spark: SparkSession,
    layout: Layout,
    symbols,
    cfg: TrendConfig | None = None,
    run_id: str | None = None,
) -> StageResult:
    """Flag trend eligibility and replace the requested symbols' partitions of the trend
    layer. Reads the regime layer, or the feature layer when the regime layer has no
    row for any requested symbol (per symbol with ``per_symbol_fallback``)."""
    cfg = cfg or TrendConfig()
    run = new_run_id(run_id)
    wanted = _wanted(symbols)
    parts = list(layout.partition_cols)
    needed = ["symbol", "date", "adj_close", "sma200", "sma50"]
    _require_stored(spark, layout.features, parts, needed, "feature layer")
    features = _only(_read_versions(spark, layout.features, FEATURES_SCHEMA, parts), wanted)
    source = features
    if layer_exists(spark, layout.regime):
        signals = _only(_read_versions(spark, layout.regime, None, parts), wanted)
        if cfg.per_symbol_fallback:
            missing = features.join(signals.select("symbol").distinct(), "symbol", "left_anti")
            source = signals.unionByName(missing, allowMissingColumns=True)
        elif not signals.isEmpty():
            source = signals
    require_columns(source, needed, "trend input")
    if source.isEmpty():
        raise ValueError("no feature or regime rows for the requested symbols")
    flagged = trend_flags(_latest_rows(source, cfg.input_mode))
    replace_partitions(flagged, layout.trend, parts, cfg.write_mode)
    written = _only(read_stored(spark, layout.trend, list(layout.partition_cols)), wanted)
    counts = {
        "total_rows": F.count(F.lit(1)),
        "trend_known_rows": F.count_if("trend_known"),
        "trend_eligible_rows": F.count_if("trend_eligible"),
    }
    report, total = _report_counts(written, counts, {}, layout.reports, run, "trend_report")
    return StageResult(run, layout.trend, report, total)


def signal_stage(spark: SparkSession, layout: Layout, symbols=None, cfg: StrategyConfig | None = None) -> DataFrame:
    """Setups, entries and momentum over the trend layer (lazy; no write)."""
    cfg = cfg or StrategyConfig()
    wanted = _wanted(symbols)
    trend = _only(read_stored(spark, layout.trend, list(layout.partition_cols)), wanted)
    df = entry_flags(setup_flags(trend, cfg), cfg)
    return rate_of_change(df, cfg.roc_period)


# -- universe ----------------------------------------------------------------

def resolve_universe_files(
    spark: SparkSession,
    tickers_file: str,
    include_file: str | None = None,
    exclude_file: str | None = None,
) -> DataFrame:
    """Resolve the universe from list files on storage: ``ticker`` and ``status``.

    Raises when a named file is missing or has an unknown format.
    """
    files = {"base": [tickers_file]}
    if include_file:
        files["include"] = [include_file]
    if exclude_file:
        files["exclude"] = [exclude_file]
    return U.resolve_universe(read_list_files(spark, files))


# Tickers are read back as written, whatever quotes, edge spaces or line breaks a rejected one holds.
SNAPSHOT_CSV = {
    "header": True, "multiLine": True, "quoteAll": True, "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_universe_snapshot(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write ticker, reject and metadata sections as CSV under ``folder`` and return the
    ticker and reject sections read back.

    ``folder`` must not exist yet: a snapshot is never written over another one.
    """
    statuses = U.resolve_universe(lines)
    sections = U.snapshot_sections(statuses)
    sections.write.mode("errorifexists").options(**SNAPSHOT_CSV).partitionBy("section").csv(f"{folder}/sections")
    summary = U.universe_summary(lines)
    files = lines.groupBy("file_name").agg(F.first("list_role").alias("list_role"))
    metadata = (
        summary.select(F.lit(utc_now_iso()).alias("resolved_at_utc"), "*")
        .select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value"))
                        for c in ["resolved_at_utc", "valid_tickers", "rejected_tickers", "excluded_tickers",
                                  "duplicate_entries", "candidate_files", "exclude_files"]
                    ]
                )
            ).alias("kv")
        )
        .select("kv.key", "kv.value")
        .unionByName(files.select(F.concat(F.lit("file:"), F.col("list_role")).alias("key"), F.col("file_name").alias("value")))
    )
    metadata.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{folder}/metadata")
    back = spark.read.schema("ticker string, ordinal bigint, section string").options(**SNAPSHOT_CSV).csv(f"{folder}/sections")
    return back.select("section", "ticker", "ordinal")


def universe_stage(spark: SparkSession, config: dict, base_dir: str | None = None) -> tuple[DataFrame, str | None]:
    """Resolve the universe named by a ``universe`` config mapping
    (``tickers_file``, optional ``include_file``, ``exclude_file`` and
    ``resolved_output_file``) and write a snapshot when an output is named.

    Relative paths resolve against ``base_dir``. Each run writes its snapshot to
    a new ``<resolved_output_file>/<run_id>`` folder, so earlier snapshots stay
    readable. Returns the statuses and the snapshot folder.
    """
    if not config.get("tickers_file"):
        raise ValueError("the universe config needs tickers_file")

    def resolve(path):
        if not path:
            return None
        return path if base_dir is None or "://" in path or path.startswith("/") else f"{base_dir.rstrip('/')}/{path}"

    files = {"base": [resolve(config["tickers_file"])]}
    for role, key in (("include", "include_file"), ("exclude", "exclude_file")):
        if config.get(key):
            files[role] = [resolve(config[key])]
    lines = read_list_files(spark, files)
    statuses = U.resolve_universe(lines)
    out = resolve(config.get("resolved_output_file"))
    if out:
        out = f"{out.rstrip('/')}/{new_run_id()}"
        write_universe_snapshot(spark, lines, out)
    return statuses, out
