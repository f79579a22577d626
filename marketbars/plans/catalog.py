"""Every named job of the library with its result key, for the command line and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketbars.plans import compaction as KJ
from marketbars.plans import feed_jobs as FJ
from marketbars.plans import panel_jobs as PJ
from marketbars.plans import stage_jobs as DJ
from marketbars.plans import storage_jobs as WJ
from marketbars.plans import stream_jobs as TJ
from marketbars.plans import strategy_jobs as SJ
from marketbars.plans import universe_jobs as UJ
from marketbars.plans import updates as NJ

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # universe
    "parse_ticker_lists": UJ.parse_ticker_lists,
    "resolve_universe": UJ.resolve_universe,
    "universe_summary": UJ.universe_summary,
    "universe_ingest_coverage": UJ.universe_ingest_coverage,
    "unreadable_ticker_files": UJ.unreadable_ticker_files,
    # ingestion and cleaning
    "ingest_daily_bars": DJ.ingest_daily_bars,
    "bar_quarantine": FJ.bar_quarantine,
    "ingest_run_report": DJ.ingest_run_report,
    "adjusted_feed_overlap": FJ.adjusted_feed_overlap,
    "feed_request_health": FJ.feed_request_health,
    "retry_queue": FJ.retry_queue,
    "repull_corrections": FJ.repull_corrections,
    "adjustment_factor_steps": FJ.adjustment_factor_steps,
    "dedupe_keep_last_read": FJ.dedupe_keep_last_read,
    "valid_bars": FJ.valid_bars,
    "clean_daily_bars": DJ.clean_daily_bars,
    "quality_report": DJ.quality_report,
    "outlier_jumps": FJ.outlier_jumps,
    "observed_calendar": FJ.observed_calendar,
    "missing_bar_runs": FJ.missing_bar_runs,
    "return_quantiles": FJ.return_quantiles,
    # stored panel and indicators
    "dedupe_latest_pull": PJ.dedupe_latest_pull,
    "calendar_align_panel": PJ.calendar_align_panel,
    "symbol_coverage": PJ.symbol_coverage,
    "stale_gap_versions": PJ.stale_gap_versions,
    "adjusted_range": PJ.adjusted_range,
    "sma_long": PJ.sma_long,
    "sma_short": PJ.sma_short,
    "volume_sma": PJ.volume_sma,
    "rolling_high": PJ.rolling_high,
    "ema": PJ.ema,
    "rsi": PJ.rsi,
    "true_range": PJ.true_range,
    "atr": PJ.atr,
    "compute_indicators": DJ.compute_indicators,
    "indicator_report": PJ.indicator_report,
    "features_as_of": PJ.features_as_of,
    # regime, trend and signals
    "regime_table": PJ.regime_table,
    "market_regime_filter": DJ.market_regime_filter,
    "regime_report": PJ.regime_report,
    "regime_spells": PJ.regime_spells,
    "trend_eligibility_filter": DJ.trend_eligibility_filter,
    "trend_report": PJ.trend_report,
    "regime_uptrend_symbols": PJ.regime_uptrend_symbols,
    "pullback_setup": PJ.pullback_setup,
    "entry_signal": PJ.entry_signal,
    "rate_of_change": PJ.rate_of_change,
    "entries_per_date": PJ.entries_per_date,
    "rank_candidates": PJ.rank_candidates,
    "daily_signal_scan": PJ.daily_signal_scan,
    # outcomes
    "next_open_fill": SJ.next_open_fill,
    "first_exit": SJ.first_exit,
    "apply_costs": SJ.apply_costs,
    "trade_log": SJ.trade_log,
    "equal_weights": SJ.equal_weights,
    "holdings": SJ.holdings,
    "holding_changes": SJ.holding_changes,
    "equity_curve": SJ.equity_curve,
    "curve_metrics": SJ.curve_metrics,
    "trade_metrics": SJ.trade_metrics,
    "signal_outcomes_by_reason": SJ.signal_outcomes_by_reason,
    # written layers and streams
    "append_partitioned_layer": WJ.append_partitioned_layer,
    "replace_partitions": WJ.replace_feature_partitions,
    "incremental_indicator_refresh": WJ.incremental_indicator_refresh,
    "universe_snapshot": WJ.universe_snapshot,
    "daily_bar_chain": WJ.daily_bar_chain,
    "ingest_commit_log": WJ.ingest_commit_log,
    "stream_latest_bars": TJ.stream_latest_bars,
    "stream_run_counts": TJ.stream_run_counts,
    # sizing and studies of the signals
    "atr_position_sizes": SJ.atr_position_sizes,
    "volatility_target": SJ.volatility_target,
    "sector_strength": SJ.sector_strength,
    "signal_forward_returns": SJ.signal_forward_returns,
    "walk_forward_validation": SJ.walk_forward_validation,
    "signal_revisions": PJ.signal_revisions,
    # upkeep of the layers
    "nightly_update": NJ.nightly_update,
    "withdraw_run": NJ.withdraw_run,
    "compact_cleaned_layer": KJ.compact_cleaned_layer,
    "rebase_adjusted_history": WJ.rebase_adjusted_history,
}

KEYS: dict[str, list[str]] = {
    "parse_ticker_lists": ["file_name", "entry_no"],
    "resolve_universe": ["ticker"],
    "universe_summary": [],
    "universe_ingest_coverage": ["symbol"],
    "unreadable_ticker_files": ["file_name"],
    "ingest_daily_bars": ["row_id"],
    "bar_quarantine": ["row_id"],
    "ingest_run_report": ["run_id", "symbol"],
    "adjusted_feed_overlap": ["run_id", "symbol"],
    "feed_request_health": ["run_id", "what_to_show"],
    "retry_queue": ["symbol", "what_to_show"],
    "repull_corrections": ["symbol", "date"],
    "adjustment_factor_steps": ["symbol", "date"],
    "dedupe_keep_last_read": ["symbol", "date"],
    "valid_bars": ["row_id"],
    "clean_daily_bars": ["symbol", "date"],
    "quality_report": [],
    "outlier_jumps": ["symbol", "date"],
    "observed_calendar": ["date"],
    "missing_bar_runs": ["symbol", "first_date"],
    "return_quantiles": ["symbol"],
    "dedupe_latest_pull": ["symbol", "date"],
    "calendar_align_panel": ["symbol", "date"],
    "symbol_coverage": ["symbol"],
    "stale_gap_versions": ["symbol", "date"],
    "adjusted_range": ["symbol", "date"],
    "sma_long": ["symbol", "date"],
    "sma_short": ["symbol", "date"],
    "volume_sma": ["symbol", "date"],
    "rolling_high": ["symbol", "date"],
    "ema": ["symbol", "date"],
    "rsi": ["symbol", "date"],
    "true_range": ["symbol", "date"],
    "atr": ["symbol", "date"],
    "compute_indicators": ["symbol", "date"],
    "indicator_report": ["symbol"],
    "features_as_of": ["symbol", "date"],
    "regime_table": ["date"],
    "market_regime_filter": ["symbol", "date"],
    "regime_report": [],
    "regime_spells": ["start_date"],
    "trend_eligibility_filter": ["symbol", "date"],
    "trend_report": [],
    "regime_uptrend_symbols": ["symbol", "date"],
    "pullback_setup": ["symbol", "date"],
    "entry_signal": ["symbol", "date"],
    "rate_of_change": ["symbol", "date"],
    "entries_per_date": ["date"],
    "rank_candidates": ["symbol", "date"],
    "daily_signal_scan": ["symbol"],
    "next_open_fill": ["symbol", "signal_date"],
    "first_exit": ["symbol", "signal_date"],
    "apply_costs": ["symbol", "signal_date"],
    "trade_log": ["symbol", "signal_date"],
    "equal_weights": ["date"],
    "holdings": ["date", "symbol", "signal_date"],
    "holding_changes": ["date", "symbol", "signal_date"],
    "equity_curve": ["date"],
    "curve_metrics": [],
    "trade_metrics": [],
    "signal_outcomes_by_reason": ["exit_reason"],
    "append_partitioned_layer": ["symbol", "year", "month"],
    "replace_partitions": ["symbol"],
    "incremental_indicator_refresh": ["symbol", "date"],
    "universe_snapshot": ["section", "ticker"],
    "daily_bar_chain": ["symbol", "date"],
    "ingest_commit_log": ["run_id"],
    "stream_latest_bars": ["symbol", "date"],
    "stream_run_counts": ["run_id", "what_to_show"],
    "restart_ingest_after_stop": ["row_id"],
    "atr_position_sizes": ["date", "symbol", "signal_date"],
    "volatility_target": ["date"],
    "sector_strength": ["date", "sector"],
    "signal_forward_returns": ["horizon", "regime", "signal"],
    "walk_forward_validation": ["test_year"],
    "signal_revisions": ["symbol", "date", "signal", "known_on"],
    "nightly_update": ["symbol"],
    "withdraw_run": ["symbol", "date"],
    "compact_cleaned_layer": ["symbol"],
    "rebase_adjusted_history": ["row_id"],
}
