"""Vectorized class probabilities for blended rows, which combine features of an input row and a background row.

The margins of linear, kernel and boosted models are sums of products, each with one factor from the input row and one
from the background row. Evaluating all pairs is therefore a matrix product, so blended rows are never materialized.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer

from threshfold.models.boosting import BoostedTrees
from threshfold.models.classifiers import Decision, KernelMargins, LinearMargins
from threshfold.models.encoding import Encoder, unpacker
from threshfold.models.shards import Binner
from threshfold.models.trees import LEAF, BinLayout, left_children
from threshfold.operators.batches import to_list_array

# Maps the features selected from the input rows to margins of shape (outputs, input rows, background rows).
_MarginFn = Callable[[np.ndarray], np.ndarray]

_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Blender:
    """Evaluates the stages after a classifier's encoder on blended rows.

    ``margins`` builds a margin function from the background rows and a mask of the features taken from the input rows.
    """

    decision: str
    margins: Callable[[np.ndarray, np.ndarray], _MarginFn]
    link: np.ndarray | None = None
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray

    @classmethod
    def of(
        cls, model: Transformer, vector_col: str, n_features: int
    ) -> "Blender | None":
        """Create a blender for ``model``, or return None if the model is unsupported.

        The model must be a linear, kernel or boosted classifier that encodes each of the ``n_features`` elements of
        ``vector_col`` independently.
        """
        match model.stages if isinstance(model, PipelineModel) else []:
            case [
                SQLTransformer() as first_stage,
                Encoder(state=encoder_state),
                *stages,
                Decision(state={"source": decision}),
            ]:
                names = [name for name, *_ in encoder_state["numbers"]]
            case _:
                return None
        is_elementwise = (
            len(names) == n_features
            and first_stage.getStatement() == unpacker(vector_col, names).getStatement()
        )
        if (
            not is_elementwise
            or encoder_state["categories"]
            or decision not in ("logits", "margins")
        ):
            return None
        match stages:
            case [LinearMargins(state={"source": "coded", "weights": weights})]:
                return cls(decision, partial(_make_linear_margin_fn, np.array(weights)))
            case [
                KernelMargins(state=kernel),
                LinearMargins(state={"source": "margins", "weights": link}),
            ]:
                make_margin_fn = partial(
                    _make_kernel_margin_fn,
                    np.array(kernel["frequencies"]),
                    np.array(kernel["weights"]),
                )
                return cls(decision, make_margin_fn, np.array(link))
            case [BoostedTrees(state=trees)]:
                binner = Binner(trees["edges"], trees["category_counts"])
                leaves = [
                    list(map(np.array, zip(*_leaves(binner.layout, *ensemble[:3]))))
                    for ensemble in trees["ensembles"]
                ]
                return cls(
                    decision,
                    partial(_make_boosted_margin_fn, leaves),
                    prepare=lambda encoded: binner(to_list_array(encoded)).T,
                )
        return None

    def worths(
        self, encoded: np.ndarray, others: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the value of the feature coalition ``mask`` for each row and class.

        This is the mean probability over the background rows ``others``, which supply the features outside ``mask``.
        """
        rows, inverse = np.unique(
            self.prepare(encoded)[:, mask], axis=0, return_inverse=True
        )
        margin_fn = self.margins(self.prepare(others), mask)
        batch_size = max(1, _PAIRS_PER_BATCH // len(others))
        means = [
            self._mean_chances(margin_fn(rows[start : start + batch_size]))
            for start in range(0, len(rows), batch_size)
        ]
        return np.hstack(means).T[inverse.ravel()]

    def _mean_chances(self, margins: np.ndarray) -> np.ndarray:
        if self.link is not None:
            margins = (
                np.tensordot(self.link[:, 1:], margins, 1) + self.link[:, :1, None]
            )
        if len(margins) == 1:
            margins = np.vstack(
                [
                    np.zeros_like(margins) if self.decision == "logits" else -margins,
                    margins,
                ]
            )
        if self.decision == "logits":
            unnormalized = np.exp(
                np.subtract(margins, margins.max(axis=0), out=margins), out=margins
            )
        else:
            unnormalized = 1 / (1 + np.exp(-margins))
        return (
            np.einsum("kro,ro->kr", unnormalized, 1 / unnormalized.sum(axis=0))
            / unnormalized.shape[2]
        )


def _make_linear_margin_fn(
    weights: np.ndarray, others: np.ndarray, mask: np.ndarray
) -> _MarginFn:
    intercepts = weights[:, :1]
    coefficients = weights[:, 1:]
    background_terms = intercepts + coefficients[:, ~mask] @ others[:, ~mask].T
    return (
        lambda rows: (coefficients[:, mask] @ rows.T)[:, :, None]
        + background_terms[:, None]
    )


def _make_kernel_margin_fn(
    frequencies: np.ndarray, weights: np.ndarray, others: np.ndarray, mask: np.ndarray
) -> _MarginFn:
    """Build the margin function of a kernel model. A background row only shifts the phase of each Fourier feature."""
    cos_weights, sin_weights = np.hsplit(
        weights[:, 1:] / math.sqrt(frequencies.shape[1]), 2
    )
    shifted = (cos_weights - 1j * sin_weights)[:, :, None] * np.exp(
        1j * (others[:, ~mask] @ frequencies[~mask])
    ).T
    background_terms = np.hstack([shifted.real, -shifted.imag])

    def compute_margins(rows: np.ndarray) -> np.ndarray:
        angles = rows @ frequencies[mask]
        return (
            np.hstack([np.cos(angles), np.sin(angles)]) @ background_terms
            + weights[:, :1, None]
        )

    return compute_margins


def _make_boosted_margin_fn(
    leaves: list[list[np.ndarray]], others: np.ndarray, mask: np.ndarray
) -> _MarginFn:
    """Build the margin function of a boosted tree model.

    A blended row reaches a leaf if the features from both source rows fall within its bounding box. Leaves with
    identical bounds on the features in ``mask`` are merged.
    """
    factors = []
    for boxes, values in leaves:
        unique_boxes, inverse = np.unique(boxes[:, mask], axis=0, return_inverse=True)
        background_terms = np.zeros((len(unique_boxes), len(others)))
        np.add.at(
            background_terms,
            inverse.ravel(),
            (_compute_box_membership(others[:, ~mask], boxes[:, ~mask]) * values).T,
        )
        factors.append((unique_boxes, background_terms))
    return lambda rows: np.array(
        [
            _compute_box_membership(rows, unique_boxes).astype(float) @ background_terms
            for unique_boxes, background_terms in factors
        ]
    )


def _leaves(
    layout: BinLayout, base_margin: float, trees: list, values: list
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each leaf's bounding box (the first and last bin of every feature) and value.

    The base margin is yielded as a leaf that covers all bins.
    """
    root_box = np.array(
        [[0, size - 1] for size in layout.sizes], np.min_scalar_type(max(layout.sizes))
    )
    yield root_box, base_margin
    for tree, node_values in zip(trees, values):
        boxes = np.tile(root_box, (len(tree), 1, 1))
        for box, split, left, value in zip(
            boxes, tree, left_children(np.array(tree)), node_values
        ):
            if split == LEAF:
                yield box, value
                continue
            feature = layout.feature[split]
            split_bin = split - layout.first[split]
            boxes[left : left + 2] = box
            boxes[left, feature, 1] = min(box[feature, 1], split_bin)
            boxes[left + 1, feature, 0] = max(box[feature, 0], split_bin + 1)


def _compute_box_membership(bins: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of shape (rows, boxes) indicating whether each row falls within each box."""
    feature_bounds = zip(
        bins.T[:, :, None], np.ascontiguousarray(boxes.transpose(1, 2, 0))
    )
    return reduce(
        np.logical_and,
        (
            (lower <= column) & (column <= upper)
            for column, (lower, upper) in feature_bounds
        ),
    )
