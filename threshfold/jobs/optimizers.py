"""Compare gradient-based optimizers on the same least-squares problem."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from threshfold.frames import collect_records, require_columns, create_local_df
from threshfold.models.least_squares import (
    DEFAULT_LEARNING_RATES,
    validate_optimizers,
    run_optimizer,
    build_standardized_loss,
)
from threshfold.sources.runs import Run, new_run

_RESULT_SCHEMA = """optimizer string, n_steps int, coefficients array<double>, final_loss double, optimal_loss double,
              converged boolean, diverged boolean"""
_HISTORY_SCHEMA = "optimizer string, step int, loss double, gradient_norm double"


def compare_optimizers(
    table: DataFrame,
    output: str,
    features: Sequence[str],
    target: str,
    optimizers: Sequence[str] = tuple(DEFAULT_LEARNING_RATES),
    rate: float | None = None,
    max_steps: int = 3000,
    tolerance: float = 1e-6,
) -> Run:
    """Regress standardized ``target`` on standardized ``features`` with each optimizer, scanning the table once.

    If ``rate`` is None, each optimizer uses its default learning rate. Writes ``results``, ``history`` and
    ``report.json``.
    """
    validate_optimizers(optimizers)
    require_columns(table, [*features, target])
    spark = table.sparkSession
    loss = build_standardized_loss(table, features, target)
    results, history = [], []
    for name in optimizers:
        fit = run_optimizer(loss, name, rate, max_steps, tolerance)
        final_metrics = fit.final_loss, loss.minimum(), fit.converged, fit.diverged
        results.append((name, len(fit.history), fit.coefficients, *final_metrics))
        history += [
            (name, step, *step_metrics)
            for step, step_metrics in enumerate(fit.history, 1)
        ]
    results_df = create_local_df(spark, results, _RESULT_SCHEMA)
    with new_run(spark, output) as run:
        run.write_table("results", results_df.coalesce(1))
        run.write_table(
            "history", create_local_df(spark, history, _HISTORY_SCHEMA).coalesce(1)
        )
        settings = {"rate": rate, "max_steps": max_steps, "tolerance": tolerance}
        run.write_report(
            {
                "features": features,
                "target": target,
                "settings": settings,
                "results": collect_records(results_df),
            }
        )
    return run
