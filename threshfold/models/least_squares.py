"""Least squares, solved exactly or by gradient methods, from a single pass over the table."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import create_local_df
from threshfold.functions.arrays import all_finite
from threshfold.operators.batches import moments_from_r_factor, compute_r_factor

# Conventional learning rate for each optimizer.
DEFAULT_LEARNING_RATES = {
    "batch_gd": 0.001,
    "momentum": 0.001,
    "nag": 0.001,
    "adagrad": 1.0,
    "rmsprop": 0.01,
    "adam": 0.01,
}
DECAY, SLOW_DECAY, EPSILON = 0.9, 0.999, 1e-8
DIVERGENCE_THRESHOLD = 100.0

_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SquaredLoss:
    """Half the mean squared error, stored as second moments that give the exact loss and gradient at any point."""

    xx: np.ndarray
    xy: np.ndarray
    yy: float

    def value(self, beta: np.ndarray) -> float:
        """Return the loss at coefficients ``beta``."""
        return float(beta @ self.xx @ beta - 2 * beta @ self.xy + self.yy) / 2

    def gradient(self, beta: np.ndarray) -> np.ndarray:
        """Return the full-batch gradient at ``beta``."""
        return self.xx @ beta - self.xy

    def minimum(self) -> float:
        """Return the minimum achievable loss."""
        return self.value(np.linalg.lstsq(self.xx, self.xy, rcond=_RANK_TOLERANCE)[0])


@dataclass(frozen=True)
class OptimizationResult:
    """Result of one optimizer run, with the loss and gradient norm of every step in ``history``."""

    coefficients: list[float]
    history: list[tuple[float, float]]
    final_loss: float
    converged: bool
    diverged: bool


def _factor_complete_rows(df: DataFrame, columns: Sequence[str]) -> np.ndarray | None:
    vector = F.array(*[F.col(name).cast("double") for name in columns])
    return compute_r_factor(df.filter(all_finite(vector)), vector)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, constant: bool = False
) -> DataFrame:
    """Return the minimum-norm least-squares coefficient per ``term``, skipping rows with null or non-finite values."""
    r_factor = _factor_complete_rows(df, [*features, target])
    rows = []
    if r_factor is not None:
        terms = ["constant", *features] if constant else features
        n_rows = moments_from_r_factor(r_factor)[0]
        design = r_factor[:, -1 - len(terms) : -1]
        response = r_factor[:, -1]
        solution = np.linalg.lstsq(design, response, rcond=_RANK_TOLERANCE)[0]
        rmse = float(np.linalg.norm(design @ solution - response)) / math.sqrt(n_rows)
        rows = [
            (term, coefficient, n_rows, rmse)
            for term, coefficient in zip(terms, solution.tolist())
        ]
    return create_local_df(
        df.sparkSession,
        rows,
        "term string, coefficient double, n_rows long, rmse double",
    )


def build_standardized_loss(
    df: DataFrame, features: Sequence[str], target: str
) -> SquaredLoss:
    """Build the loss for regressing the standardized target on standardized features. Constant columns become 0."""
    r_factor = _factor_complete_rows(df, [*features, target])
    correlation = np.zeros((len(features) + 1,) * 2)
    if r_factor is not None:
        cross_products = moments_from_r_factor(r_factor)[2]
        scale = np.sqrt(cross_products.diagonal())
        scale[scale <= _RANK_TOLERANCE * np.linalg.norm(r_factor[:, 1:], axis=0)] = (
            np.inf
        )
        correlation = cross_products / np.outer(scale, scale)
    return SquaredLoss(correlation[:-1, :-1], correlation[:-1, -1], correlation[-1, -1])


def validate_optimizers(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if any name is not a supported optimizer."""
    unknown = [name for name in names if name not in DEFAULT_LEARNING_RATES]
    if unknown:
        raise ValueError(
            f"Unknown optimizer {', '.join(unknown)}; choose from {', '.join(DEFAULT_LEARNING_RATES)}"
        )


def run_optimizer(
    loss: SquaredLoss,
    optimizer: str,
    rate: float | None = None,
    max_steps: int = 3000,
    tolerance: float = 1e-6,
) -> OptimizationResult:
    """Run an optimizer from zero coefficients until the norm of the last step's gradient is below ``tolerance``."""
    validate_optimizers([optimizer])
    beta, history = np.zeros(len(loss.xy)), []
    steps = _iter_optimizer_steps(
        optimizer, loss.gradient, beta, rate or DEFAULT_LEARNING_RATES[optimizer]
    )
    with np.errstate(over="ignore", invalid="ignore"):
        while len(history) < max_steps and (
            not history or tolerance <= history[-1][1] < math.inf
        ):
            beta, gradient = next(steps)
            history.append((loss.value(beta), float(np.linalg.norm(gradient))))
        final_loss = loss.value(beta)
        within_tolerance = np.linalg.norm(loss.gradient(beta)) < tolerance
    diverged = not final_loss <= DIVERGENCE_THRESHOLD
    return OptimizationResult(
        beta.tolist(),
        history,
        final_loss,
        bool(within_tolerance) and not diverged,
        diverged,
    )


def _iter_optimizer_steps(
    optimizer: str,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    beta: np.ndarray,
    rate: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the updated coefficients and the gradient used at each step.

    All six update rules divide a direction (the gradient or its moving average) by a scale, which the adaptive
    optimizers derive from squared gradients.
    """
    first_moment = second_moment = np.zeros_like(beta)
    for step in count(1):
        gradient = gradient_fn(
            beta - DECAY * rate * first_moment if optimizer == "nag" else beta
        )
        first_moment = DECAY * first_moment + (1 - DECAY) * gradient
        direction = first_moment if optimizer in ("momentum", "nag") else gradient
        scale = 1.0
        if optimizer == "adagrad":
            second_moment = second_moment + gradient**2
            scale = np.sqrt(second_moment) + EPSILON
        elif optimizer == "rmsprop":
            second_moment = DECAY * second_moment + (1 - DECAY) * gradient**2
            scale = np.sqrt(second_moment) + EPSILON
        elif optimizer == "adam":
            second_moment = SLOW_DECAY * second_moment + (1 - SLOW_DECAY) * gradient**2
            direction = first_moment / (1 - DECAY**step)
            scale = np.sqrt(second_moment / (1 - SLOW_DECAY**step)) + EPSILON
        beta = beta - rate * direction / scale
        yield beta, gradient
