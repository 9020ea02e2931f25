"""Tunable parameters of the trading system, grouped by what they control."""

from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class TradingConfig:
    """Starting capital, trade size, transaction costs and daily loss limit of a portfolio."""

    starting_cash: float = 1000.0
    trade_size: float = 50.0
    fee: float = 0.001
    slippage: float = 0.0005
    daily_loss_limit: float = 0.02

    @property
    def trip_cost_pct(self) -> float:
        """Round-trip transaction cost, as a percentage of the trade size."""
        return 2 * (self.fee + self.slippage) * 100


@dataclass(frozen=True)
class SignalThresholds:
    """Pattern signal thresholds for entering and exiting a position."""

    enter_similarity: float = 0.20
    exit_similarity: float = 0.10
    min_outcome_pct: float = 0.1
    min_viability_ratio: float = 1.5

    def __post_init__(self) -> None:
        if self.exit_similarity > self.enter_similarity:
            raise ValueError(
                "exit_similarity must not exceed enter_similarity, or one signal could ask for both"
            )


@dataclass(frozen=True)
class StalenessLimits:
    """Maximum data age and heartbeat lag, in seconds, allowed when opening a position."""

    signal_age_s: float = 120.0
    price_age_s: float = 30.0
    signal_lag_s: float = 180.0
    price_lag_s: float = 60.0


@dataclass(frozen=True)
class PatternConfig:
    """Parameters for building a pattern from a window of candles.

    ``size`` closes are averaged in groups of ``factor`` and labelled with the returns over the next ``horizon``
    closes. Windows whose standard deviation is below ``min_deviation_pct`` percent of their mean are flat.
    """

    size: int = 60
    horizon: int = 60
    factor: int = 5
    min_deviation_pct: float = 0.05

    def __post_init__(self) -> None:
        if self.dimensions < 2 or self.horizon < 0:
            raise ValueError(
                "a shape needs at least two steps and a horizon that is not negative"
            )

    @property
    def step(self) -> int:
        return max(self.factor, 1)

    @property
    def dimensions(self) -> int:
        return self.size // self.step


@dataclass(frozen=True)
class MatchingConfig:
    """Candidate selection and alert threshold for live matching. A ``min_gain_pct`` of 0 disables that filter."""

    k: int = 5
    min_gain_pct: float = 0.1
    alert_similarity: float = 0.85


# Candidate values for each threshold in a parameter sweep.
ENTER_SIMILARITIES = (0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40)
EXIT_SIMILARITIES = (0.05, 0.10, 0.15, 0.20)
MIN_OUTCOMES_PCT = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)
MIN_VIABILITY_RATIOS = (1.0, 1.5, 2.0, 2.5)


def threshold_grid() -> list[SignalThresholds]:
    """Return the 528 default threshold sets. A set's ``param_id`` is its 1-based index in the list."""
    combinations = product(
        ENTER_SIMILARITIES, EXIT_SIMILARITIES, MIN_OUTCOMES_PCT, MIN_VIABILITY_RATIOS
    )
    return [
        SignalThresholds(enter, exit_, *rest)
        for enter, exit_, *rest in combinations
        if exit_ < enter
    ]
