"""Cox proportional hazards regression with Efron's method for ties and a ridge penalty.

The likelihood requires the hazard-weighted moments of the risk set at every event time. The time axis is
partitioned into cells: boundary times, which include every heavily tied duration, and the open intervals
between them. A first, shuffle-free pass aggregates the moments per cell, which is enough to evaluate events
at the boundaries. A second pass runs only if events also fall inside intervals, and scans each interval (a
bounded share of the rows) in its own task.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.arrays import linear_score
from threshfold.models.base import JsonStateTransformer
from threshfold.models.encoding import Encoder, fit_encoder, with_indicators
from threshfold.models.newton import Quadratic, minimize
from threshfold.operators.batches import (
    moments_from_r_factor,
    reduce_batches,
    reduce_by_key,
    to_matrix,
    compute_r_factor,
)
from threshfold.scratch import cached

NUM_TIME_BOUNDARIES = 1024
MAX_PARTIAL_NUMBERS = 1 << 20
ROWS_PER_INTERVAL = 1_000_000

_EXACT_TIE_TERMS = 65_536


class CoxModel(JsonStateTransformer):
    """A fitted Cox model that adds ``partial_hazard``, each row's hazard relative to the baseline."""

    @property
    def coefficients(self) -> dict[str, float]:
        """The log hazard ratio per unit of each non-constant covariate."""
        return self.state["coefficients"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = Encoder(**self.state["encoder"])
        hazard = F.exp(
            linear_score(
                "coded", self.state["weights"], category_counts=encoder.category_counts
            )
        )
        return encoder.transform(dataset).select(
            *dataset.columns, hazard.alias("partial_hazard")
        )


def fit_cox(
    survival_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    penalty: float = 0.1,
    borders: int = NUM_TIME_BOUNDARIES,
) -> CoxModel:
    """Fit a Cox model to the ``duration`` and ``event`` columns.

    Maximises the mean partial log-likelihood minus ``penalty / 2`` times the sum of squared coefficients of
    the standardised covariates. Missing numeric values are imputed with the median, and the first value of
    each categorical column is the reference level.
    """
    if {"duration", "event"} & {*numeric_cols, *categorical_cols}:
        raise ValueError("The duration and the event cannot be covariates")
    encoder = fit_encoder(
        survival_df, numeric_cols, categorical_cols, missing=None, drop_first=True
    )
    names = encoder.feature_names
    one_hot_encode = partial(with_indicators, encoder.category_counts)
    weights = scales = np.zeros(len(names))
    with cached(
        encoder.transform(survival_df).selectExpr(
            "double(duration) AS duration", "event", "coded"
        )
    ) as rows:
        r_factor = (
            compute_r_factor(rows, F.col("coded"), one_hot_encode) if names else None
        )
        if r_factor is not None:
            n_rows, means, scatter_matrix = moments_from_r_factor(r_factor)
            stddevs = np.sqrt(scatter_matrix.diagonal() / max(n_rows - 1, 1))
            scales = np.divide(
                1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 1e-9
            )
            likelihood = _PartialLikelihood(
                lambda encoded: (one_hot_encode(encoded) - means) * scales,
                _choose_time_boundaries(rows, n_rows, borders),
            )
            weights = scales * minimize(
                partial(likelihood.loss, rows), np.full(len(names), penalty * n_rows)
            )
    encoder_stddevs = {name: stddev for name, *_, stddev in encoder.state["numbers"]}
    coefficients = {
        name: float(w) / encoder_stddevs.get(name, 1.0)
        for name, w, scale in zip(names, weights, scales)
        if scale
    }
    return CoxModel(
        encoder=encoder.state, weights=weights.tolist(), coefficients=coefficients
    )


def _choose_time_boundaries(
    rows: DataFrame, n_rows: int, min_intervals: int
) -> np.ndarray:
    """Return all distinct durations if there are few, otherwise quantiles, which include any heavily tied duration."""
    durations = rows.select("duration").distinct().limit(min_intervals + 1).collect()
    if len(durations) > min_intervals:
        n_intervals = max(min_intervals, math.ceil(n_rows / ROWS_PER_INTERVAL))
        durations = rows.approxQuantile(
            "duration", np.linspace(0, 1, n_intervals + 1).tolist(), 0.5 / n_intervals
        )
    return np.unique(durations)


class _PartialLikelihood:
    """Evaluates the partial log-likelihood and its derivatives, packed into a single matrix.

    The value is at [0, 0], the gradient is in the rest of the first row and column, and the Hessian is the
    remaining block. The moment matrix of a set of rows, sum(w [1 x]'[1 x]), has the same layout.
    """

    def __init__(
        self, covariates: Callable[[np.ndarray], np.ndarray], borders: np.ndarray
    ) -> None:
        self.covariates = covariates
        self.borders = borders

    def loss(self, rows: DataFrame, beta: np.ndarray) -> Quadratic:
        terms = -self._evaluate(rows, beta)
        return terms[0, 0], terms[0, 1:], terms[1:, 1:]

    def _cell_moments(self, rows: DataFrame, beta: np.ndarray) -> dict[int, np.ndarray]:
        """Aggregate ``_summaries`` per cell. With many covariates, they are reduced by key on the executors."""

        def summarize_by_cell(batch: pa.RecordBatch) -> Iterator[tuple]:
            return self._summaries(
                batch, beta, self._cells(batch["duration"].to_numpy())
            )

        def merge_moments(left: dict, right: dict) -> dict:
            return {
                cell: left.get(cell, 0) + right.get(cell, 0)
                for cell in left.keys() | right.keys()
            }

        if (2 * len(self.borders) + 1) * 3 * (len(beta) + 1) ** 2 > MAX_PARTIAL_NUMBERS:
            return reduce_by_key(
                rows, summarize_by_cell, np.add, lambda _, moments: moments
            )
        return reduce_batches(
            rows, lambda batch: dict(summarize_by_cell(batch)), merge_moments
        )

    def _evaluate(self, rows: DataFrame, beta: np.ndarray) -> np.ndarray:
        moments_by_cell = self._cell_moments(rows, beta)
        total = np.zeros((len(beta) + 1,) * 2)
        at_risk = 0.0
        at_risk_by_interval = {}
        for cell in sorted(moments_by_cell, reverse=True):
            row_moments, _, unweighted_moments = moments_by_cell[cell]
            if cell % 2:
                total += _compute_efron_terms(
                    at_risk + row_moments, moments_by_cell[cell], beta
                )
            elif unweighted_moments[0, 0]:
                at_risk_by_interval[cell] = at_risk
            at_risk = at_risk + row_moments
        return (
            total + self._within_gaps(rows, beta, at_risk_by_interval)
            if at_risk_by_interval
            else total
        )

    def _within_gaps(
        self, rows: DataFrame, beta: np.ndarray, at_risk_by_interval: dict
    ) -> np.ndarray:
        def assign_cells(durations: pa.Array) -> pa.Array:
            return pa.array(self._cells(durations.to_numpy()))

        def scan_interval(interval: pa.Table) -> pa.Table:
            total = 0.0
            at_risk = at_risk_by_interval.get(interval["cell"][0].as_py(), 0.0)
            for _, summary in self._summaries(
                interval, beta, -interval["duration"].to_numpy()
            ):
                at_risk = at_risk + summary[0]
                total = total + _compute_efron_terms(at_risk, summary, beta)
            return pa.table({"total": [pickle.dumps(total)]})

        interval_df = rows.withColumn(
            "cell", F.arrow_udf(assign_cells, "long")("duration")
        ).filter("cell % 2 = 0")
        totals_df = interval_df.groupBy("cell").applyInArrow(
            scan_interval, "total binary"
        )
        return reduce_batches(
            totals_df,
            lambda batch: sum(map(pickle.loads, batch["total"].to_pylist())),
            np.add,
        )

    def _cells(self, durations: np.ndarray) -> np.ndarray:
        """Map durations to cell ids in time order: odd for boundaries, even for the intervals around them."""
        return np.searchsorted(self.borders, durations, "left") + np.searchsorted(
            self.borders, durations, "right"
        )

    def _summaries(
        self, rows: pa.RecordBatch | pa.Table, beta: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each key in ascending order with three stacked moment matrices.

        These are the hazard-weighted moments of all rows, and the hazard-weighted and unweighted moments of events.
        """
        x = np.column_stack(
            [np.ones(len(keys)), self.covariates(to_matrix(rows["coded"]))]
        )
        hazard = np.exp(x[:, 1:] @ beta)
        event = rows["event"].to_numpy()
        weights = np.stack([hazard, hazard * event, event])
        order = np.argsort(keys, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            yield keys[indices[0]], (weights[:, None, indices] * x[indices].T) @ x[
                indices
            ]


def _compute_efron_terms(
    at_risk: np.ndarray, summary: np.ndarray, beta: np.ndarray
) -> np.ndarray | float:
    """Return the log-likelihood contribution of the events at one time.

    Efron's method removes tied events from the risk set in equal fractions.
    """
    _, event_moments, unweighted_moments = summary
    if not unweighted_moments[0, 0]:
        return 0.0
    fractions, counts = _compute_tie_fractions(round(unweighted_moments[0, 0]))
    denominators = at_risk[0, 0] - fractions * event_moments[0, 0]
    coefs = np.stack([1 / denominators, -fractions / denominators])
    first_moments = np.stack([at_risk[0], event_moments[0]])
    terms = (
        first_moments.T @ ((coefs * counts) @ coefs.T) @ first_moments
        - (coefs[0] @ counts) * at_risk
        - (coefs[1] @ counts) * event_moments
    )
    terms[0] = terms[:, 0] = unweighted_moments[0] - (coefs @ counts) @ first_moments
    terms[0, 0] = unweighted_moments[0, 1:] @ beta - counts @ np.log(denominators)
    return terms


def _compute_tie_fractions(n_events: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Efron fractions 0/d to (d-1)/d for d tied events, each with a count of 1.

    Beyond ``_EXACT_TIE_TERMS`` events, the smooth part of the sum is approximated by Gauss-Legendre quadrature.
    """
    remaining = np.arange(1, min(n_events, _EXACT_TIE_TERMS) + 1.0)
    counts = np.ones(len(remaining))
    if n_events > _EXACT_TIE_TERMS:
        nodes, node_weights = np.polynomial.legendre.leggauss(64)
        low = math.log(_EXACT_TIE_TERMS + 0.5)
        high = math.log(n_events + 0.5)
        points = np.exp(low + (nodes + 1) / 2 * (high - low))
        remaining = np.append(remaining, points)
        counts = np.append(counts, node_weights / 2 * (high - low) * points)
    return 1 - remaining / n_events, counts
