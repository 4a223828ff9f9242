"""Job configuration. Validation runs at construction, so invalid values fail fast."""

import math
from dataclasses import dataclass

PLAIN_MODE = "No Leverage"
LEVERAGED_MODE = "With Leverage"


def require_finite(name: str, value: float) -> None:
    if not math.isfinite(value):
        raise ValueError(f"{name} must be finite, not {value}")


def require_positive(name: str, value: float) -> None:
    if not 0 < value < math.inf:
        raise ValueError(f"{name} must be finite and above 0, not {value}")


def require_fraction(name: str, value: float) -> None:
    if not 0 < value <= 1:
        raise ValueError(f"{name} must lie in (0, 1], not {value}")


@dataclass(frozen=True)
class Strategy:
    """Entry rules, exit rules and fees for long trades.

    A trade opens at the close of a bar whose score exceeds `threshold` and whose average true
    range exceeds `volatility_ratio` times its rolling median. It exits when the price rises by
    `take_profit` or falls by `stop_loss`, or times out after `max_hold` bars. `fee` is per side.
    """

    take_profit: float = 0.0023
    stop_loss: float = 0.0008
    max_hold: int = 5
    threshold: float = 0.65
    volatility_ratio: float = 1.2
    fee: float = 0.0004

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            require_finite(name, value)
        require_positive("max_hold", self.max_hold)

    @property
    def labelling(self) -> dict[str, float]:
        """The settings that determine how rows are labelled."""
        return {
            name: getattr(self, name)
            for name in ("take_profit", "stop_loss", "max_hold")
        }


@dataclass(frozen=True)
class Sizing:
    """Position sizing for a leveraged account: a fraction of its capital times the leverage."""

    leverage: float = 3.0
    initial_capital: float = 1000.0
    capital_fraction: float = 1.0

    def __post_init__(self) -> None:
        require_positive("leverage", self.leverage)
        require_positive("initial_capital", self.initial_capital)
        require_fraction("capital_fraction", self.capital_fraction)


@dataclass(frozen=True)
class Slippage:
    """A more conservative cost model: `ticks` ticks of slippage per fill, plus `fee` per side."""

    tick_size: float = 0.5
    ticks: int = 2
    fee: float = 0.0005
    position_size: float = 1.0

    @property
    def per_fill(self) -> float:
        return float(self.ticks * self.tick_size)


@dataclass(frozen=True)
class Grid:
    """Parameter grid for a sweep. Each combination runs both unleveraged and with `leverage`."""

    take_profits: tuple[float, ...] = tuple(bps / 10_000 for bps in range(16, 26))
    thresholds: tuple[float, ...] = (0.65, 0.70, 0.75)
    leverage: float = Sizing.leverage

    def __post_init__(self) -> None:
        require_positive("leverage", self.leverage)
        for name, values in (
            ("take_profits", self.take_profits),
            ("thresholds", self.thresholds),
        ):
            if not values or len(set(values)) < len(values):
                raise ValueError(
                    f"{name} needs at least one value and no repeats, not {values}"
                )
            for value in values:
                require_finite(name, value)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of the gradient-boosted classifier.

    Training data is capped at roughly `max_train_rows` rows, sampled by a hash of symbol and
    timestamp; all held-out rows are scored. MLlib does not regularize the values of small leaves,
    so each leaf of the pooled model needs `min_leaf_rows` rows or `min_leaf_share` of the training
    sample, whichever is smaller. Per-symbol trees regularize their leaf values instead.
    """

    trees: int = 300
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    min_leaf_rows: int = 1200
    min_leaf_share: float = 0.125
    max_train_rows: int = 2_000_000

    def __post_init__(self) -> None:
        for name in ("trees", "max_depth", "min_leaf_rows", "max_train_rows"):
            require_positive(name, getattr(self, name))
        for name in ("learning_rate", "row_share", "feature_share", "min_leaf_share"):
            require_fraction(name, getattr(self, name))


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming job.

    By default the job processes all available files and exits. With `every_seconds` it polls
    for new files at that interval until stopped. `files_per_batch` spreads a backlog over
    several micro-batches, oldest files first; 0 processes it in a single batch.
    """

    every_seconds: int = 0
    files_per_batch: int = 0
