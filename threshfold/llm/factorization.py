"""Binary factorization machine (Rendle 2010) trained by iterative parameter mixing (McDonald et al. 2010).

The log-odds of a row x are ``bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``. This models every pairwise feature
interaction with one low-dimensional latent vector per feature, and the sum over all pairs takes linear time.

Training rows are partitioned into shards of bounded size. In each round, every shard updates the global model with
proximal AdaGrad, and Spark averages the results.
"""

import math
import pickle
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.llm.texts import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    segmented_arange,
)
from threshfold.operators.batches import reduce_batches
from threshfold.scratch import cached

_FACTOR_INIT_SCALE = 0.01


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``inputs`` (feature indices) and ``values``."""

    offsets: np.ndarray
    inputs: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = np.repeat(self.offsets[row_indices], sizes) + segmented_arange(
            sizes
        )
        return SparseRows(
            sizes_to_offsets(sizes),
            self.inputs[entry_indices],
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class FactorizationMachineSettings:
    """Hyperparameters for minimising the total log loss plus ``l1 * sum(|w|) + factor_l2 * sum(|v| ** 2)``.

    In each of the ``rounds``, a shard runs full epochs over its rows until it has taken at least ``min_steps`` steps.
    """

    n_factors: int = 8
    l1: float = 0.05
    factor_l2: float = 2.0
    learning_rate: float = 0.5
    factor_rate: float = 0.05
    rounds: int = 6
    min_steps: int = 100
    batch_rows: int = 128
    shard_rows: int = 4096


@dataclass(frozen=True)
class FactorizationMachine:
    """Factorization machine for binary classification.

    ``parameters`` has one column per feature and a final column for the bias. Row 0 holds the linear weights, and the
    remaining rows hold the latent factors.
    """

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss."""
        probs, factor_sums = self._forward(rows)
        row_ids = offsets_to_segment_ids(rows.offsets)
        n_cols = self.parameters.shape[1]
        error = (probs - labels) / len(labels)
        linear_grad = error[row_ids] * rows.values
        entry_grads = [
            linear_grad,
            *(linear_grad * factor_sum[row_ids] for factor_sum in factor_sums),
        ]
        gradient = np.array(
            [np.bincount(rows.inputs, grad, n_cols) for grad in entry_grads], float
        )
        gradient[1:] -= self.parameters[1:] * np.bincount(
            rows.inputs, linear_grad * rows.values, n_cols
        )
        gradient[0, -1] = error.sum()
        return gradient

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities and each row's weighted sum of latent vectors.

        Squaring that sum counts every pairwise interaction twice and every self-interaction once.
        """
        row_ids = offsets_to_segment_ids(rows.offsets)
        n_rows = len(rows.offsets) - 1
        sums = np.array(
            [
                np.bincount(row_ids, coefs[rows.inputs] * rows.values, n_rows)
                for coefs in self.parameters
            ]
        )
        self_terms = np.bincount(
            row_ids,
            np.square(self.parameters[1:]).sum(axis=0)[rows.inputs] * rows.values**2,
            n_rows,
        )
        logits = (
            self.parameters[0, -1]
            + sums[0]
            + (np.square(sums[1:]).sum(axis=0) - self_terms) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), sums[1:]


def fit_factorization_machine(
    examples: DataFrame,
    n_features: int,
    settings: FactorizationMachineSettings = FactorizationMachineSettings(),
    seed: int = DEFAULT_SEED,
) -> FactorizationMachine:
    """Train a factorization machine on all rows of ``examples``.

    ``examples`` must be materialized and have the columns ``draw`` (uniformly random), ``label`` (0 or 1), ``inputs``
    and ``values``. The result is independent of row order and partitioning. Empty input gives a model that always
    predicts 0.5.
    """
    n_rows = examples.count()
    initial_params = np.zeros((1 + settings.n_factors, n_features + 1))
    if not n_rows:
        return FactorizationMachine(initial_params)
    initial_params[1:, :-1] = np.random.default_rng(seed).normal(
        0, _FACTOR_INIT_SCALE, (settings.n_factors, n_features)
    )
    n_shards = math.ceil(n_rows / settings.shard_rows)
    sharded = examples.withColumn(
        "shard", F.pmod("draw", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    state = np.stack([initial_params, np.zeros_like(initial_params)])
    with cached(
        sharded.groupBy("shard").applyInArrow(_serialize_shard, "shard binary")
    ) as shards:
        # Populate the cache in a separate job, or each task of the first round would hold two Python workers at once.
        shards.count()
        for round_index in range(settings.rounds):
            state = _train_and_average_shards(
                shards, state, settings, n_rows, (seed, round_index)
            )
    return FactorizationMachine(state[0])


def _serialize_shard(members: pa.Table) -> pa.Table:
    members = members.sort_by([("draw", "ascending"), ("label", "ascending")])
    inputs, values = (members[name].combine_chunks() for name in ("inputs", "values"))
    csr_arrays = (
        sizes_to_offsets(inputs.value_lengths()),
        inputs.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return pa.table(
        {"shard": [pickle.dumps((csr_arrays, members["label"].to_numpy()))]}
    )


def _train_and_average_shards(
    shards: DataFrame,
    state: np.ndarray,
    settings: FactorizationMachineSettings,
    n_rows: int,
    seed: tuple,
) -> np.ndarray:
    """Train each shard starting from ``state`` and average the resulting states, weighted by row count."""

    def train_shards(batch: pa.RecordBatch) -> np.ndarray:
        deserialized = (pickle.loads(payload.as_py()) for payload in batch["shard"])
        return sum(
            len(y) * _descend(state, SparseRows(*x), y, settings, n_rows, seed)
            for x, y in deserialized
        )

    return reduce_batches(shards, train_shards, np.add) / n_rows


def _descend(
    state: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    settings: FactorizationMachineSettings,
    n_rows: int,
    seed: tuple,
) -> np.ndarray:
    """Run mini-batch proximal AdaGrad. ``state`` holds the parameters and their accumulated squared gradients."""
    parameters, squared_grads = state = state.copy()
    rng = np.random.default_rng(seed)
    n_batches = math.ceil(len(labels) / settings.batch_rows)
    learning_rates = np.array(
        [settings.learning_rate, *[settings.factor_rate] * settings.n_factors]
    )[:, None]
    for _ in range(math.ceil(settings.min_steps / n_batches)):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            gradient = FactorizationMachine(parameters).gradient(
                rows.take(batch), labels[batch]
            )
            squared_grads += gradient**2
            step_size = learning_rates / (
                np.sqrt(squared_grads) + 1 / settings.batch_rows
            )
            parameters -= step_size * gradient
            l1_threshold = step_size[0, :-1] * settings.l1 / n_rows
            parameters[0, :-1] -= np.clip(
                parameters[0, :-1], -l1_threshold, l1_threshold
            )
            parameters[1:] /= 1 + 2 * step_size[1:] * settings.factor_l2 / n_rows
    return state
