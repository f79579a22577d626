"""Ingestion of landed vendor bars: typing, quarantine, adjusted close and provenance.

Both feeds go through the same lenient typing. Rows without a usable symbol,
date or price are dropped into a quarantine with the first reason they fail.
Trade bars then take the close of the adjusted feed of the same run as their
adjusted close. Everything is set-based: a failing symbol yields rows in the
reports, never an exception that stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.config import IngestConfig
from marketbars.functions.parse import nan_to_null, parse_bar_date
from marketbars.functions.ratios import ieee_divide, safe_ratio
from marketbars.functions.text import normalize_symbol
from marketbars.functions.versions import pick_max

PRICES = ["open", "high", "low", "close"]

INGESTED_COLUMNS = [
    "row_id", "symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
    "adjustment_factor", "adjustment_method", "what_to_show", "exchange", "currency", "source",
    "pulled_at_utc",
]


def drop_reason() -> Column:
    """First failed parsing check of a landed row, null when the row is kept."""
    symbol = normalize_symbol("symbol")
    date = parse_bar_date("bar_date")
    missing_price = F.lit(False)
    for p in PRICES:
        missing_price = missing_price | nan_to_null(p).isNull()
    return (
        F.when(symbol.isNull() | (symbol == ""), F.lit("bad_symbol"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(missing_price, F.lit("missing_price"))
    )


def typed_feed_rows(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Every landed row of both feeds, typed, with its run and a ``drop_reason``.

    ``pulled_at_utc`` falls back to the request's ``requested_at``. The read
    order ``(file_name, row_no, row_id)`` is carried along as the stable arrival
    order used later to keep the last read.
    """
    req = requests.select("request_id", "run_id", F.col("requested_at"))
    typed = bars.join(req, "request_id", "left").select(
        "row_id",
        "request_id",
        "run_id",
        normalize_symbol("symbol").alias("symbol"),
        F.col("what_to_show"),
        parse_bar_date("bar_date").alias("date"),
        *[nan_to_null(p).alias(p) for p in PRICES],
        F.coalesce(F.col("volume"), F.lit(0)).cast("long").alias("volume"),
        "exchange",
        "currency",
        F.coalesce(F.col("pulled_at_utc"), F.col("requested_at")).alias("pulled_at_utc"),
        F.col("pulled_at_utc").alias("landed_pulled_at_utc"),
        "file_name",
        "row_no",
        drop_reason().alias("drop_reason"),
    )
    return typed


def quarantine(bars: DataFrame) -> DataFrame:
    """Every landed row that ingestion drops, with the first reason it fails."""
    return bars.select("row_id", "what_to_show", drop_reason().alias("reason")).where(F.col("reason").isNotNull())


def kept_rows(typed: DataFrame, feed: str | None = None) -> DataFrame:
    """Typed rows that pass parsing, optionally of one feed."""
    kept = typed.where(F.col("drop_reason").isNull())
    if feed is not None:
        kept = kept.where(F.col("what_to_show") == feed)
    return kept


def ingest_bars(bars: DataFrame, requests: DataFrame, cfg: IngestConfig | None = None, keep_order: bool = False) -> DataFrame:
    """Typed trade bars with adjusted close, factor, method and provenance.

    One row per kept trade row, re-pulls and copies included. ``keep_order``
    adds ``run_id``, ``file_name`` and ``row_no`` (the arrival order).
    """
    return ingest_typed(typed_feed_rows(bars, requests), cfg, keep_order)


def ingest_typed(
    typed: DataFrame, cfg: IngestConfig | None = None, keep_order: bool = False, mark_adjusted: bool = False, keep_request: bool = False
) -> DataFrame:
    """:func:`ingest_bars` from already typed rows (see :func:`typed_feed_rows`).

    Both feeds are shuffled once by ``(symbol, run_id)``, which also spreads a
    symbol requested in every run over many tasks. Within that partition a
    same-date range frame finds the adjusted close (latest pull, then last read;
    repeated adjusted dates collapse there and cannot multiply trade rows), and
    a whole-partition frame tells whether any trade date of the run matched.
    One scan and one exchange, no join. ``mark_adjusted`` adds ``from_adjusted_feed``:
    whether a row's adjusted close came from that feed; ``keep_request`` adds ``request_id``.
    """
    cfg = cfg or IngestConfig()
    kept = kept_rows(typed).where(F.col("what_to_show").isin(cfg.trades_feed, cfg.adjusted_feed))
    is_adj = F.col("what_to_show") == cfg.adjusted_feed
    w = Window.partitionBy("symbol", "run_id").orderBy("date")
    same_date = w.rangeBetween(Window.currentRow, Window.currentRow)
    whole_run = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = F.struct(
        F.col("pulled_at_utc").isNotNull(), F.col("pulled_at_utc"), F.col("file_name"), F.col("row_no"), F.col("row_id")
    )
    with_adj = kept.withColumn(
        "adjusted_close", F.max_by(F.when(is_adj, F.col("close")), F.when(is_adj, order)).over(same_date)
    )
    matched = F.bool_or(F.when(~is_adj, F.col("adjusted_close").isNotNull())).over(whole_run)
    out = with_adj.withColumn("_matched_any", matched).where(~is_adj)
    out = out.withColumn("adj_close", F.coalesce(F.col("adjusted_close"), F.col("close"))).withColumns(
        {
            "adjustment_method": F.when(F.col("_matched_any"), F.lit(cfg.adjusted_method)).otherwise(F.lit("none")),
            "adjustment_factor": safe_ratio("adj_close", "close"),
            "what_to_show": F.lit(cfg.trades_feed),
            "source": F.lit(cfg.source),
        }
    )
    cols = list(INGESTED_COLUMNS)
    if keep_order:
        cols += ["run_id", "file_name", "row_no"]
    if mark_adjusted:
        cols.append(F.col("adjusted_close").isNotNull().alias("from_adjusted_feed"))
    if keep_request:
        cols.append("request_id")
    return out.select(*cols)


def run_symbol_report(
    ingested: DataFrame, typed: DataFrame, requests: DataFrame, cfg: IngestConfig | None = None
) -> DataFrame:
    """Per requested ``(run_id, symbol)``: trade rows, method, success and warning.

    ``ingested`` must carry ``run_id`` (see ``keep_order``). The warning explains
    a ``none`` method of a symbol that did ingest: the adjusted request failed,
    returned nothing, or its dates never met the trade dates.
    """
    cfg = cfg or IngestConfig()
    req = requests.select("run_id", normalize_symbol("symbol").alias("symbol"), "what_to_show", "status", "requested_at", "request_id")
    requested = req.select("run_id", "symbol").distinct()
    per_symbol = ingested.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("trade_rows"), F.max("adjustment_method").alias("adjustment_method")
    )
    latest_adj = pick_max(
        req.where(F.col("what_to_show") == cfg.adjusted_feed),
        ["run_id", "symbol"],
        [F.col("requested_at"), F.col("request_id")],
        ["status"],
    ).withColumnRenamed("status", "adjusted_status")
    adj_rows = (
        kept_rows(typed, cfg.adjusted_feed)
        .groupBy("run_id", "symbol")
        .agg(F.count(F.lit(1)).alias("adjusted_rows"))
    )
    df = (
        requested.join(per_symbol, ["run_id", "symbol"], "left")
        .join(latest_adj, ["run_id", "symbol"], "left")
        .join(adj_rows, ["run_id", "symbol"], "left")
    )
    trade_rows = F.coalesce(F.col("trade_rows"), F.lit(0)).cast("long")
    method = F.coalesce(F.col("adjustment_method"), F.lit("none"))
    succeeded = trade_rows > 0
    warning = (
        F.when((method != "none") | ~succeeded, F.lit(None).cast("string"))
        .when(F.col("adjusted_status").isNull() | (F.col("adjusted_status") == "error"), F.lit("failed_feed"))
        .when((F.col("adjusted_status") == "empty") | (F.coalesce(F.col("adjusted_rows"), F.lit(0)) == 0), F.lit("empty_feed"))
        .otherwise(F.lit("no_overlap"))
    )
    return df.select(
        "run_id",
        "symbol",
        trade_rows.alias("trade_rows"),
        succeeded.alias("succeeded"),
        method.alias("adjustment_method"),
        warning.alias("warning"),
    )


def adjusted_feed_overlap(typed: DataFrame, cfg: IngestConfig | None = None) -> DataFrame:
    """Per ``(run_id, symbol)``: distinct trade dates, adjusted dates, dates in both,
    adjusted-only dates and adjusted dates landed more than once (kept rows only)."""
    cfg = cfg or IngestConfig()
    kept = kept_rows(typed)
    per_date = kept.groupBy("run_id", "symbol", "date").agg(
        F.count_if(F.col("what_to_show") == cfg.trades_feed).alias("_t"),
        F.count_if(F.col("what_to_show") == cfg.adjusted_feed).alias("_a"),
    )
    return per_date.groupBy("run_id", "symbol").agg(
        F.count_if(F.col("_t") > 0).alias("trade_dates"),
        F.count_if(F.col("_a") > 0).alias("adjusted_dates"),
        F.count_if((F.col("_t") > 0) & (F.col("_a") > 0)).alias("matched_dates"),
        F.count_if((F.col("_t") == 0) & (F.col("_a") > 0)).alias("adjusted_only_dates"),
        F.count_if(F.col("_a") > 1).alias("repeated_adjusted_dates"),
    )


def keep_last_read(ingested: DataFrame) -> DataFrame:
    """Per ``(symbol, date)`` of ingested rows: ``row_id`` of the last read and ``versions``.

    Needs the arrival order columns (see ``keep_order``); pull times do not matter.
    """
    order = [F.col("file_name"), F.col("row_no"), F.col("row_id")]
    return pick_max(ingested, ["symbol", "date"], order, ["row_id"], {"versions": F.count(F.lit(1))})


def repull_corrections(ingested: DataFrame) -> DataFrame:
    """Keys pulled at two or more times whose earliest and latest versions differ.

    Ties at either end go to the last read. ``close_change`` is null when the
    first close is zero.
    """
    read = [F.col("file_name"), F.col("row_no"), F.col("row_id")]
    micros = F.unix_micros(F.col("pulled_at_utc"))
    payload = F.struct("pulled_at_utc", *[F.col(c) for c in ["open", "high", "low", "close", "volume"]])
    # Two or more distinct pull times is min < max; a plain aggregate, where a
    # distinct count next to other aggregates would expand every row.
    per_key = ingested.groupBy("symbol", "date").agg(
        (F.min("pulled_at_utc") < F.max("pulled_at_utc")).alias("_repulled"),
        F.max(F.struct((-micros).alias("k"), *read, payload.alias("v"))).alias("_first"),
        F.max(F.struct(micros.alias("k"), *read, payload.alias("v"))).alias("_last"),
    )
    first, last = F.col("_first.v"), F.col("_last.v")
    differs = F.lit(False)
    for c in ["open", "high", "low", "close", "volume"]:
        differs = differs | ~first[c].eqNullSafe(last[c])
    return per_key.where(F.coalesce(F.col("_repulled"), F.lit(False)) & differs).select(
        "symbol",
        "date",
        first["pulled_at_utc"].alias("first_pull"),
        last["pulled_at_utc"].alias("last_pull"),
        first["close"].alias("first_close"),
        last["close"].alias("last_close"),
        (F.try_divide(last["close"], F.when(first["close"] != 0, first["close"])) - 1.0).alias("close_change"),
    )


def adjustment_factor_steps(ingested: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Dividend and split adjustments as steps in the adjustment factor between
    consecutive sessions of a symbol (adjusted rows only, latest pull per key).

    ``step = prev_factor / factor - 1`` is the share removed by the event.
    """
    adjusted = ingested.where(F.col("adjustment_method") != "none")
    order = [F.col("pulled_at_utc").isNotNull(), F.col("pulled_at_utc"), F.col("file_name"), F.col("row_no"), F.col("row_id")]
    latest = pick_max(adjusted, ["symbol", "date"], order, ["adjustment_factor"])
    w = Window.partitionBy("symbol").orderBy("date")
    df = latest.select(
        "symbol",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("adjustment_factor").over(w).alias("prev_factor"),
        F.col("adjustment_factor").alias("factor"),
    )
    # IEEE division: a step from or to a zero factor is infinite, so it is reported.
    change = F.abs(ieee_divide("factor", "prev_factor") - 1.0)
    return df.where(~F.isnan(change) & (change > threshold)).select(
        "symbol", "date", "prev_date", "prev_factor", "factor",
        (ieee_divide("prev_factor", "factor") - 1.0).alias("step"),
    )
