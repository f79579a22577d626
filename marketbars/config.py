"""Stage settings as frozen dataclasses; values become literals in the plans."""

from __future__ import annotations

from dataclasses import dataclass, field

WRITE_MODES = ("upsert_latest", "append")


@dataclass(frozen=True)
class IngestConfig:
    """Landed vendor feeds: which feed carries raw and adjusted bars."""

    # Vendor label stamped on ingested rows as ``source`` and used in the
    # adjustment method name; the landed feeds are that broker's daily bars.
    source: str = "ibkr"
    trades_feed: str = "TRADES"
    adjusted_feed: str = "ADJUSTED_LAST"

    @property
    def adjusted_method(self) -> str:
        return f"{self.source}_adjusted_last_factor"


@dataclass(frozen=True)
class CleanConfig:
    """Cleaning: the return threshold above which a day is flagged as an outlier."""

    outlier_return_threshold: float = 0.20


@dataclass(frozen=True)
class IndicatorConfig:
    """Indicator periods; names stay fixed whatever the period (``sma200`` may hold a 10-row mean)."""

    sma_long: int = 200
    sma_short: int = 50
    ema: int = 20
    rsi: int = 14
    atr: int = 14
    rolling_high: int = 20
    volume_sma: int = 50
    include_volume_sma50: bool = True
    write_mode: str = "upsert_latest"

    def __post_init__(self) -> None:
        check_write_mode(self.write_mode)


@dataclass(frozen=True)
class RegimeConfig:
    """``input_mode`` is the mode in which the feature layer was written: only appended layers hold several versions of a key."""

    benchmark_symbol: str = "SPY"
    write_mode: str = "upsert_latest"
    input_mode: str = "upsert_latest"

    def __post_init__(self) -> None:
        check_write_mode(self.write_mode)
        check_write_mode(self.input_mode)


@dataclass(frozen=True)
class TrendConfig:
    """``input_mode`` is the mode in which the layers read were written, as in :class:`RegimeConfig`."""

    write_mode: str = "upsert_latest"
    input_mode: str = "upsert_latest"
    per_symbol_fallback: bool = False

    def __post_init__(self) -> None:
        check_write_mode(self.write_mode)
        check_write_mode(self.input_mode)


@dataclass(frozen=True)
class StrategyConfig:
    """Pullback strategy rules (setup, entry, ranking, exits, costs, sizing)."""

    rsi_below: float = 35.0
    setup_lookback: int = 5
    rsi_reclaim: float = 45.0
    roc_period: int = 63
    max_new_signals: int = 10
    max_positions: int = 10
    stop_loss: float = 0.07
    time_limit: int = 20
    take_profit: float = 0.10
    use_take_profit: bool = False
    slippage_bps: float = 2.0
    commission: float = 0.0
    notional: float = 10000.0
    weight_cap: float = 0.15
    target_volatility: float = 0.10
    volatility_sessions: int = 63
    sessions_per_year: int = 252
    benchmark_symbol: str = "SPY"


@dataclass(frozen=True)
class ChainConfig:
    """All stage settings of the daily chain."""

    ingest: IngestConfig = field(default_factory=IngestConfig)
    clean: CleanConfig = field(default_factory=CleanConfig)
    indicators: IndicatorConfig = field(default_factory=IndicatorConfig)
    regime: RegimeConfig = field(default_factory=RegimeConfig)
    trend: TrendConfig = field(default_factory=TrendConfig)
    strategy: StrategyConfig = field(default_factory=StrategyConfig)


def check_write_mode(mode: str) -> str:
    """Reject unknown write modes instead of silently appending."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write_mode {mode!r}; expected one of {', '.join(WRITE_MODES)}")
    return mode
