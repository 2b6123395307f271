"""Load, profile and compare raw table snapshots."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import collect_records
from threshfold.functions.cells import parse_number
from threshfold.functions.columns import as_column
from threshfold.operators import profiling
from threshfold.operators.cleaning import clean_cells, clean_and_deduplicate
from threshfold.operators.drift import build_drift_report
from threshfold.operators.joins import join_lookup, join_materialized_lookup
from threshfold.scratch import checkpoint
from threshfold.sources.csv import compute_file_fingerprints, read_csv
from threshfold.sources.runs import Run, new_run


def ingest_snapshots(
    spark: SparkSession,
    source: str,
    output: str,
    keep: Sequence[str] = ("snapshot_name",),
    multiline: bool | None = None,
) -> Run:
    """Load raw CSV files into a cleaned, deduplicated table. The ``keep`` columns are left unchanged.

    Writes ``cleaned``, the size and SHA-256 of every source file as ``files``, and ``provenance.json``.
    Files are scanned for multiline values unless ``multiline`` is set; a file without any can be split across tasks.
    """
    raw_df = read_csv(spark, source, multiline)
    with new_run(spark, output) as run:
        outputs = {
            "cleaned": lambda: clean_and_deduplicate(raw_df, keep),
            "files": lambda: compute_file_fingerprints(spark, source),
        }
        cleaned_df, _ = run.write_tables(outputs)
        shape = {"n_rows": cleaned_df.count(), "n_columns": len(cleaned_df.columns)}
        run.write_report(
            {"source": source, **shape, "loaded_at": datetime.now(UTC).isoformat()},
            "provenance",
        )
    return run


def profile_table(table: DataFrame, output: str, by: Sequence[str] = ()) -> Run:
    """Infer column types and profile every column of a table, separately for each ``by`` group.

    Writes ``columns``, ``totals``, the ``quantiles`` and ``correlations`` of numeric columns, and the
    ``top_values`` of categorical and boolean ones. Only ``totals`` counts duplicate rows.
    """
    spark = table.sparkSession
    profile_keys = [*by, "column_name"]
    row_counts_df = checkpoint(profiling.count_copies(clean_cells(table, by)))
    distinct_df = row_counts_df.drop("_copies")
    parsed_df = checkpoint(
        profiling.with_readings(profiling.value_counts(distinct_df, by))
    )
    with new_run(spark, output) as run:
        types_df = run.write_table(
            "columns", profiling.column_profiles(parsed_df, by)
        ).select(*profile_keys, "column_type")
        typed_df = join_materialized_lookup(parsed_df, types_df, profile_keys)
        numeric_df = typed_df.filter("column_type = 'numeric' AND number IS NOT NULL")
        numeric_counts_df = numeric_df.groupBy(
            *profile_keys, F.col("number").alias("value")
        ).agg(F.sum("n").alias("n"))
        outputs = {
            "totals": lambda: profiling.table_totals(row_counts_df, by),
            "quantiles": lambda: profiling.weighted_summary(
                numeric_counts_df, profile_keys
            ),
            "correlations": lambda: _numeric_correlations(
                distinct_df, types_df.filter("column_type = 'numeric'"), by
            ),
            "top_values": lambda: profiling.top_values(
                typed_df.filter("column_type IN ('categorical', 'boolean')"), by
            ),
        }
        run.write_tables(outputs)
    return run


def _numeric_correlations(
    table: DataFrame, numeric_columns_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    column_names = sorted(
        row["column_name"]
        for row in collect_records(numeric_columns_df.select("column_name").distinct())
    )
    parsed_df = table.select(
        *by,
        *[
            parse_number(as_column(name).cast("string")).alias(name)
            for name in column_names
        ]
    )
    group_columns_df = numeric_columns_df.groupBy(*by).agg(
        F.collect_list("column_name").alias("_numeric")
    )
    pairs_df = join_lookup(
        profiling.correlations(parsed_df, column_names, by), group_columns_df, by
    )
    return pairs_df.filter(
        "array_contains(_numeric, column_a) AND array_contains(_numeric, column_b)"
    ).drop("_numeric")


def compare_snapshots(
    current: DataFrame, baseline: DataFrame, output: str, bins: int = 10
) -> Run:
    """Measure and classify drift for every column shared by two raw snapshots. Writes ``drift`` and ``summary.json``."""
    with new_run(current.sparkSession, output) as run:
        drift_records = collect_records(
            run.write_table(
                "drift",
                build_drift_report(
                    clean_and_deduplicate(current),
                    clean_and_deduplicate(baseline),
                    bins,
                ),
            )
        )
        labels = [row["psi_label"] for row in drift_records]
        label_counts = {
            label: labels.count(label)
            for label in ("no_drift", "moderate_drift", "severe_drift")
        }
        run.write_report(
            {
                "columns_per_label": label_counts,
                "max_psi": max(row["psi"] for row in drift_records),
            },
            "summary",
        )
    return run
