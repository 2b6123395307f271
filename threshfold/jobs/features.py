"""Fit a feature transformer on any table and apply it to new data without refitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import collect_records, require_columns
from threshfold.functions.columns import quoted
from threshfold.models.base import load_model
from threshfold.models.features import FeatureRecipe
from threshfold.operators.profiling import model_roles
from threshfold.sources.runs import Run, new_run


def fit_features(
    table: DataFrame,
    output: str,
    target: str,
    exclude: Sequence[str] = (),
    second_degree: bool = True,
) -> Run:
    """Infer column roles and fit a feature transformer on all columns except ``target`` and those in ``exclude``.

    Writes ``model`` (the transformer with its roles, statistics and categories) and ``report.json``.
    """
    require_columns(table, [target, *exclude])
    candidates_df = table.drop(target, *exclude)
    inferred_roles = {
        row["column_name"]: row["role"]
        for row in collect_records(model_roles(candidates_df))
    }
    roles = {
        name: inferred_roles[name]
        for name in candidates_df.columns
        if name in inferred_roles
    }
    transformer = FeatureRecipe(roles, second_degree).fit(candidates_df)
    with new_run(table.sparkSession, output) as run:
        transformer.save(run.path("model"))
        settings = {
            "target": target,
            "exclude": list(exclude),
            "second_degree": second_degree,
        }
        n_features = len(transformer.stages[-1].feature_names)
        run.write_report(
            {"settings": settings, "roles": roles, "n_features": n_features}
        )
    return run


def apply_features(
    table: DataFrame, model_path: str, output: str, keep: Sequence[str] = ()
) -> Run:
    """Encode rows with a saved transformer, without refitting. Writes ``features``, including the ``keep`` columns."""
    require_columns(table, keep)
    encoded_df = load_model(table.sparkSession, model_path).transform(table)
    with new_run(table.sparkSession, output) as run:
        run.write_table(
            "features",
            encoded_df.select(
                *map(quoted, keep), F.concat("scaled", "one_hot").alias("features")
            ),
        )
    return run
