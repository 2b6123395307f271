"""Explain saved forests and boosted trees with exact Shapley values.

Forests are explained in terms of class probabilities, and boosted trees in terms of raw scores. Input rows must have
the columns required by the saved preprocessing stages. If the input has a ``features`` array, rows where it is
incomplete or non-finite are rejected.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from threshfold.frames import require_columns
from threshfold.models.base import load_model
from threshfold.models.explain import compute_class_importance
from threshfold.models.node_table import TreeModel
from threshfold.models.tree_shap import compute_tree_shapley_values
from threshfold.operators.cleaning import split_invalid_vectors
from threshfold.sources.runs import Run, new_run


def explain_trees(
    rows: DataFrame, model_path: str, output: str, key: Sequence[str] = ("request_id",)
) -> Run:
    """Compute feature attributions for every prediction of a saved tree model, without a background dataset.

    Writes ``attributions`` per row and class, their mean magnitude per class and feature as ``importance``, and the
    ``rejected`` rows with their rejection reason.
    """
    return _run_explanation(rows, None, model_path, output, key)


def explain_trees_against(
    rows: DataFrame,
    background: DataFrame,
    model_path: str,
    output: str,
    key: Sequence[str] = ("request_id",),
) -> Run:
    """Compute feature attributions relative to a saved tree model's mean prediction over all ``background`` rows.

    Writes the same tables as ``explain_trees``.
    """
    return _run_explanation(rows, background, model_path, output, key)


def compute_feature_attributions(
    rows: DataFrame,
    model: PipelineModel,
    key: Sequence[str],
    background: DataFrame | None = None,
) -> DataFrame:
    """Return the tree model's ``prediction``, ``base_value`` and ``attributions`` per ``key`` and ``class_no``."""
    preprocessing, tree_model = _split_tree_pipeline(model)
    inputs_df = preprocessing.transform(rows).select(*key, tree_model.source)
    attributions_df = compute_tree_shapley_values(
        inputs_df,
        tree_model,
        None if background is None else preprocessing.transform(background),
    )
    return attributions_df.drop(tree_model.source).withColumnRenamed(
        "output_no", "class_no"
    )


def _split_tree_pipeline(model: PipelineModel) -> tuple[PipelineModel, TreeModel]:
    for index, stage in enumerate(model.stages):
        if isinstance(stage, TreeModel):
            return PipelineModel(model.stages[:index]), stage
    raise ValueError("The saved model is neither a forest nor boosted trees")


def _split_invalid_rows(rows: DataFrame, n_inputs: int) -> tuple[DataFrame, DataFrame]:
    if "features" in rows.columns:
        return split_invalid_vectors(rows, "features", n_inputs)
    return rows, rows.limit(0).selectExpr("*", "'' AS reason")


def _run_explanation(
    rows: DataFrame,
    background: DataFrame | None,
    model_path: str,
    output: str,
    key: Sequence[str],
) -> Run:
    require_columns(rows, key)
    model = load_model(rows.sparkSession, model_path)
    n_inputs = _split_tree_pipeline(model)[1].n_inputs
    valid_df, rejected_df = _split_invalid_rows(rows, n_inputs)
    valid_background_df = (
        None if background is None else _split_invalid_rows(background, n_inputs)[0]
    )
    with new_run(rows.sparkSession, output) as run:
        attributions_df = run.write_table(
            "attributions",
            compute_feature_attributions(valid_df, model, key, valid_background_df),
        )
        importance_df = compute_class_importance(attributions_df)
        rejection_reasons_df = rejected_df.select(*key, "reason")
        run.write_tables(
            {
                "importance": lambda: importance_df,
                "rejected": lambda: rejection_reasons_df,
            }
        )
    return run
