"""Monitor monthly drift of streaming data against a fixed baseline using the population stability index (PSI)."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threshfold.functions.arrays import array_sum
from threshfold.functions.cells import parse_date, parse_number, strip_space
from threshfold.functions.columns import nested_literal, quoted
from threshfold.operators.drift import psi_label, psi_term
from threshfold.operators.quantiles import (
    bin_index,
    equal_frequency_probabilities,
    compute_exact_quantiles,
    unpivot_numeric_columns,
)
from threshfold.sources.keyed_table import KeyedTable
from threshfold.sources.runs import list_complete_runs, new_run
from threshfold.streaming.arrivals import read_file_stream, start_stream

_BINS_SCHEMA = "map<string,struct<edges:array<double>,shares:array<double>>>"


def monitor_drift(
    baseline: DataFrame,
    source: str,
    output: str,
    date_column: str,
    columns: Sequence[str],
    bins: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the monthly PSI for each of ``columns``. These columns and ``date_column`` are read as strings.

    The baseline bins are saved on the first start and reused after a restart. The streaming state is one count
    per month, column and bin, so no watermark is needed and late rows are always included.
    """
    spark = baseline.sparkSession
    baseline_bins = _load_or_compute_bins(baseline, columns, bins, f"{output}/baseline")
    column_bins = F.try_element_at(
        nested_literal(baseline_bins, _BINS_SCHEMA), F.col("column_name")
    )
    stream_df = read_file_stream(
        spark,
        source,
        ", ".join(f"{quoted(name)} string" for name in [date_column, *columns]),
    )
    with_month_df = stream_df.withColumn(
        "month_start", F.trunc(parse_date(strip_space(date_column)), "month")
    )
    unpivoted_df = _cells(with_month_df, columns, ["month_start"]).filter(
        "month_start IS NOT NULL"
    )
    bin_counts = F.expr(
        f"array({', '.join(f'count_if(bin_no = {bin_no})' for bin_no in range(bins))}) AS counts"
    )
    binned_df = unpivoted_df.withColumn(
        "bin_no", bin_index(F.col("value"), column_bins["edges"])
    )
    counts_df = binned_df.groupBy("month_start", "column_name").agg(
        F.count("*").alias("n_current"), bin_counts
    )
    psi_terms = F.zip_with(
        "counts",
        column_bins["shares"],
        lambda count, share: psi_term(count / F.col("n_current"), share),
    )
    psi_df = counts_df.withColumn(
        "psi", F.coalesce(array_sum(psi_terms), F.lit(0.0))
    ).drop("counts")
    writer = psi_df.withColumn(
        "psi_label", psi_label(F.col("psi"))
    ).writeStream.outputMode("update")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_monthly_drift_table(batch_df.sparkSession, output).upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    return start_stream(writer.foreachBatch(upsert_batch), output, every)


def read_monthly_drift(spark: SparkSession, output: str) -> DataFrame:
    """Read the current PSI and its label for each month and column."""
    return _get_monthly_drift_table(spark, output).read().drop("batch_id")


def _get_monthly_drift_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/months",
        ["month_start", "column_name"],
        "batch_id",
        F.year("month_start"),
    )


def _cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return unpivot_numeric_columns(
        df.withColumns({name: parse_number(name) for name in columns}),
        columns,
        id_columns,
    )


def _load_or_compute_bins(
    baseline: DataFrame, columns: Sequence[str], bins: int, bins_dir: str
) -> dict[str, Any]:
    """Load, or compute and save, the baseline's inner quantile edges and bin proportions for each non-empty column."""
    if existing_runs := list_complete_runs(baseline.sparkSession, bins_dir):
        return existing_runs[0].report("bins")
    unpivoted_df = _cells(baseline, columns)
    edges = dict(
        compute_exact_quantiles(
            unpivoted_df, "value", equal_frequency_probabilities(bins), ["column_name"]
        ).collect()
    )
    column_edges = F.try_element_at(
        nested_literal(edges, "map<string,array<double>>"), F.col("column_name")
    )
    bin_counts = {name: [0] * bins for name in edges}
    for name, bin_no, count in (
        unpivoted_df.groupBy("column_name", bin_index(F.col("value"), column_edges))
        .count()
        .collect()
    ):
        bin_counts[name][bin_no] = count
    baseline_bins = {
        name: {
            "edges": edges[name],
            "shares": [n / sum(bin_counts[name]) for n in bin_counts[name]],
        }
        for name in edges
    }
    with new_run(baseline.sparkSession, bins_dir) as run:
        run.write_report(baseline_bins, "bins")
    return baseline_bins
