"""Mix sources to target weights with proportionate-fair (Pfair) scheduling.

In every prefix of the mix, each source deviates from its target share by less than one block; see ``pfair`` for the
algorithm. Weights are applied exactly as given at any data size. Documents are ranked within their source and
assigned to slots using only their keys, and the full rows are shuffled once to join with that assignment.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threshfold.frames import collect_records, require_columns, create_local_df
from threshfold.functions.randomness import DEFAULT_SEED, seeded_hash
from threshfold.llm.pfair import build_slot_table
from threshfold.llm.shuffles import (
    SPLITS_PER_PARTITION,
    hash_range_bucket,
    get_shuffle_partitions,
    materialize,
    with_rank,
)
from threshfold.operators.joins import join_lookup
from threshfold.operators.ordering import running_totals

MAX_SOURCES = 100_000
Source = str | None

_SOURCE_SCHEMA = (
    "name string, source_no long, weight double, n_blocks long, n_bands long"
)


def count_rows_by_source(docs: DataFrame) -> dict[Source, int]:
    """Count rows per source, treating null as its own source. Raises if there are more than ``MAX_SOURCES``."""
    require_columns(docs, ["source"])
    counts = docs.groupBy(F.col("source").cast("string").alias("name")).count()
    return {row["name"]: row["count"] for row in collect_records(counts, MAX_SOURCES)}


def compute_tempered_weights(
    sizes: Mapping[Source, int],
    exponent: float = 0.5,
    max_epochs: int = 1,
    boosts: Mapping[str, float] | None = None,
) -> dict[Source, int]:
    """Compute weights proportional to ``size ** exponent`` times any ``boosts``, so large sources do not dominate.

    Each weight is the number of rows to sample. A source of mean size gets one epoch and no source gets more than
    ``max_epochs``, so a tiny source is neither heavily oversampled nor ends the mix early.
    """
    mean_size = sum(sizes.values()) / max(len(sizes), 1)
    target_rows = {
        name: mean_size * (size / mean_size) ** exponent * (boosts or {}).get(name, 1)
        for name, size in sizes.items()
    }
    return {
        name: min(math.ceil(round(n_rows, 6)), max_epochs * sizes[name])
        for name, n_rows in target_rows.items()
    }


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale ``weights`` to the smallest integers with the same ratios, parsing each from its decimal string form."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    shares = [weight / total for weight in exact_weights]
    common_denominator = math.lcm(*(share.denominator for share in shares))
    return [int(share * common_denominator) for share in shares]


def schedule_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    block_rows: int = 1,
    max_epochs: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign documents to positions in a mix that interleaves the sources according to ``weights``.

    Each source is ordered by a hash of ``doc_id`` and split into blocks of ``block_rows``; the last may be smaller. An
    exhausted source starts its next ``epoch``, and the mix ends before any source would exceed ``max_epochs``.

    The result has one row per occurrence of a document. The struct ``row`` holds all input columns, so their names
    cannot collide with ``weight``, ``epoch``, ``block_no``, ``release``, ``deadline``, ``slot`` (contiguous from 0,
    with ``release <= slot < deadline``), ``position`` (the row order) and the mix's ``n_slots``. A document that is
    not sampled, such as one from a source with no weight, has a single row with a null slot.

    Use the key None to weight a null source. Texts are not inspected, so null, empty and long ones are treated the
    same. Duplicate rows each get a position; rows with the same ``doc_id``, including null, are adjacent in an
    unspecified order. Empty input gives an empty result.
    """
    require_columns(docs, ["doc_id", "source"])
    if block_rows < 1 or max_epochs < 1:
        raise ValueError("block_rows and max_epochs must be at least 1")
    sizes = dict(
        sorted(
            count_rows_by_source(docs).items(),
            key=lambda item: (item[0] is None, item[0]),
        )
    )
    int_weights = to_integer_weights([weights.get(name, 0) for name in sizes])
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(docs)
    period = sum(int_weights) or 1
    block_counts = [-(-size // block_rows) for size in sizes.values()]
    bucket_rows = max(1, sum(sizes.values()) // (SPLITS_PER_PARTITION * n_partitions))
    bucket_counts = [-(-size // bucket_rows) for size in sizes.values()]
    source_records = zip(
        sizes,
        range(len(sizes)),
        [weight / period for weight in int_weights],
        block_counts,
        bucket_counts,
    )
    sources = F.broadcast(create_local_df(spark, source_records, _SOURCE_SCHEMA))

    # Upper bound on the mix length: by this slot, some source must supply a block beyond its last allowed epoch.
    horizon = min(
        (
            -(-(n * max_epochs + 1) * period // weight)
            for n, weight in zip(block_counts, int_weights)
            if weight
        ),
        default=0,
    )
    slots = materialize(
        build_slot_table(spark, int_weights, horizon, n_partitions), "slots"
    )
    block_slots = slots.join(sources, "source_no").selectExpr(
        *slots.columns, "block_no div n_blocks AS epoch", "block_no % n_blocks AS block"
    )
    n_slots = (
        block_slots.filter(F.col("epoch") >= max_epochs)
        .selectExpr("nvl(min(slot), 0)")
        .first()[0]
    )

    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        seeded_hash(["doc_id"], seed, "mix").alias("draw"),
    )
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
    keys = rows.select("source_no", "draw", "n_bands")
    ranked = with_rank(
        keys,
        "source_no",
        hash_range_bucket(F.col("draw"), F.col("n_bands")),
        ["draw"],
        "rank",
    )
    ranked = _add_tiebreakers(ranked, n_partitions).withColumn(
        "block", F.expr(f"rank div {block_rows}")
    )
    assignments = ranked.join(
        block_slots.filter(F.col("slot") < n_slots).hint("merge"),
        ["source_no", "block"],
        "left",
    )
    assignments = assignments.repartitionById(n_partitions, "task").hint("shuffle_hash")
    scheduled = _add_tiebreakers(rows, n_partitions).join(
        assignments, ["task", "source_no", "draw", "tie_no"]
    )
    schedule_cols = ["weight", "epoch", "block_no", "release", "deadline", "slot"]
    position_expr = f"slot * {block_rows} + rank % {block_rows} AS position"
    return scheduled.selectExpr(
        "row", *schedule_cols, position_expr, f"{n_slots}L AS n_slots"
    )


def sort_by_mix_order(schedule: DataFrame) -> DataFrame:
    """Return the documents sampled by ``schedule_mix`` with their original columns, globally sorted in mix order.

    Slots are contiguous, so equal-width slot ranges give balanced partitions without a sampling pass.
    """
    n_partitions = get_shuffle_partitions(schedule)
    partition_id = F.expr(f"int(slot * {n_partitions} div greatest(n_slots, 1))")
    sampled = schedule.filter(F.col("slot").isNotNull()).repartitionById(
        n_partitions, partition_id
    )
    return sampled.sortWithinPartitions("position").select("row.*")


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to a table that was written in order, such as the output of ``sort_by_mix_order``.

    Spark reads files in arbitrary order and recomputes input splits for every scan. Positions are therefore derived
    only from file metadata: the part number in the Parquet file name and the row index within that file. Any input
    other than a plain file scan is materialized first. The job fails on a row from a file that was added after the
    per-file row counts were computed.
    """
    if not _is_file_scan(docs):
        docs = materialize(docs, "ordered-rows")
    metadata = docs.metadataColumn("_metadata")
    rows = docs.withColumns(
        {"_file": metadata["file_path"], "_index": metadata["row_index"]}
    )
    file_row_counts = rows.groupBy("_file").agg((F.max("_index") + 1).alias("n"))
    part_no = F.regexp_extract("_file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    cumulative_counts = running_totals(
        file_row_counts, [part_no, F.length("_file"), "_file"], ["n"]
    )
    with_offsets = join_lookup(
        rows,
        cumulative_counts.selectExpr("_file", "n_running - n AS _start"),
        ["_file"],
        "left",
    )
    file_offset = F.coalesce(
        "_start",
        F.raise_error("The table's files changed while its rows were numbered"),
    )
    return with_offsets.withColumn("position", file_offset + F.col("_index")).drop(
        "_file", "_index", "_start"
    )


def _is_file_scan(docs: DataFrame) -> bool:
    try:
        return bool(docs.inputFiles()) and docs.metadataColumn("_metadata") is not None
    except AnalysisException:
        return False


def _add_tiebreakers(df: DataFrame, n_partitions: int) -> DataFrame:
    """Partition rows by a ``task`` id derived from ``draw``, and add ``tie_no`` to break ties on source and draw."""
    partitioned = df.withColumn(
        "task", F.pmod("draw", F.lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "task")
    tie_window = Window.partitionBy("task", "source_no", "draw").orderBy("draw")
    return partitioned.withColumn("tie_no", F.row_number().over(tie_window))
