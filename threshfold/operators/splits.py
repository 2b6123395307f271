"""Splits, folds, batches and samples with exact sizes, independent of row order and partitioning."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column, nested_literal, quoted
from threshfold.functions.randomness import DEFAULT_SEED, seeded_hash
from threshfold.operators.ordering import top_k_per_group, with_position

MAX_SEARCHED_STRATA = 16

_HASH_BITS = 60
_BITS_PER_PASS = 10

# Each split boundary lists the fractions that precede it. Each fraction is rounded to a row count separately.
_SplitBoundaries = Sequence[Sequence[Fraction]]


def random_split(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = 0.2,
    validation_share: float = 0.0,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column (train, validation or test), with sizes exact to the nearest row in every stratum.

    The key and strata columns are scanned several times, so persist ``df`` first if it is expensive to compute.
    """
    test, validation = map(
        Fraction, _to_decimal_fractions(test_share, validation_share)
    )
    assigned_df = _assign_stratified_splits(
        df, seeded_hash(key, seed, "split"), strata, [[test], [test, validation]]
    )
    return assigned_df.selectExpr(
        "*", "array('test', 'validation', 'train')[_part] AS split"
    ).drop("_part")


def assign_folds(
    df: DataFrame,
    key: Sequence[str],
    folds: int = 5,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based ``fold``, assigned as in ``random_split``. Fold sizes in a stratum differ by at most one."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    borders = [[Fraction(fold, folds)] for fold in range(1, folds)]
    return _assign_stratified_splits(
        df, seeded_hash(key, seed, "fold"), strata, borders
    ).withColumnRenamed("_part", "fold")


def assign_shuffled_batches(
    df: DataFrame, key: Sequence[str], batch_size: int = 256, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` following a global pseudo-random order. Only the last batch may be partial."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    batched_df = with_position(
        df.withColumn("_draw", seeded_hash(key, seed, "batch")), ["_draw", *key]
    ).selectExpr(
        "*",
        f"position div {batch_size} AS batch_no",
        f"int(position % {batch_size}) AS slot",
    )
    return batched_df.drop("_draw", "position", "group_size")


def ordered_split(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    test_share: float = 0.1,
    validation_share: float = 0.1,
) -> DataFrame:
    """Add ``row_no`` and ``split`` following ``order``: train first, then validation, then test."""
    test, validation = _to_decimal_fractions(test_share, validation_share)
    split = f"""CASE WHEN position < floor(group_size * {1 - test - validation:f}) THEN 'train'
                     WHEN position < floor(group_size * {1 - test:f}) THEN 'validation' ELSE 'test' END AS split"""
    assigned_df = with_position(df, order).selectExpr("*", split)
    return assigned_df.drop("group_size").withColumnRenamed("position", "row_no")


def hold_out_tail(
    df: DataFrame, order: Sequence[ColumnOrName], validation_share: float = 0.1
) -> DataFrame:
    """Add ``split``: validation for the last ``validation_share`` of rows by ``order`` (at least one), else train."""
    _, share = _to_decimal_fractions(0.0, validation_share)
    is_held_out = f"position >= group_size - greatest(1, floor(group_size * {share:f}))"
    assigned_df = with_position(df, order).selectExpr(
        "*", f"if({is_held_out}, 'validation', 'train') AS split"
    )
    return assigned_df.drop("position", "group_size")


def leave_last_out(df: DataFrame, user: str, time: str, key: str) -> DataFrame:
    """Add ``split``: each user's latest row is test and the previous one validation, provided a train row remains.

    Only each user's three latest rows are ranked; their labels are joined back to ``df`` on the unique ``key``.
    """
    latest_df = top_k_per_group(
        df.select(user, time, key), [user], [F.desc(time), F.desc(key)], 3, "_recency"
    )
    user_keys_df = latest_df.groupBy(user).agg(
        F.sort_array(F.collect_list(F.struct("_recency", key)))[key].alias("_keys")
    )
    labels = "if(size(_keys) = 3, array('test', 'validation'), array('validation'))"
    holdout_df = user_keys_df.filter("size(_keys) > 1").selectExpr(
        "_keys", f"posexplode({labels}) AS (_index, split)"
    )
    holdout_df = holdout_df.select(F.expr("_keys[_index]").alias(key), "split")
    return df.join(holdout_df, key, "left").fillna({"split": "train"})


def take_first_rows(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a zero-based ``sample_no``.

    Each task keeps only its local first ``n`` rows, and the partial results are merged on an executor.
    """
    keyed_df = df.select(
        F.struct(*map(as_column, order)).alias("_order"), F.struct("*").alias("_row")
    )
    head_df = (
        keyed_df.orderBy("_order")
        .limit(n)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("_head"))
    )
    return head_df.select(F.posexplode("_head._row").alias("sample_no", "_row")).select(
        "sample_no", "_row.*"
    )


def sample_random_rows(
    df: DataFrame, key: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, with a zero-based ``sample_no``."""
    return take_first_rows(df, [seeded_hash(key, seed, "sample"), *key], n)


def sample_evenly_spaced_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Sample ``n`` evenly spaced rows by ``order``, including the first and last, numbered in ``sample_no``."""
    num_intervals = f"(least({n}, group_size) - 1)"
    span = "greatest(group_size - 1, 1)"
    numbered_df = with_position(df, order).selectExpr(
        f"int((position * {num_intervals} + {span} - 1) div {span}) AS sample_no", "*"
    )
    return numbered_df.filter(
        f"position = (sample_no * {span}) div greatest({num_intervals}, 1)"
    ).drop("position", "group_size")


def _assign_stratified_splits(
    df: DataFrame, row_hash: Column, strata: Sequence[str], borders: _SplitBoundaries
) -> DataFrame:
    """Add ``_part``, the number of ``borders`` at or before the row when its stratum is ordered by ``row_hash``.

    With few strata, finding the hash threshold at each boundary is enough and avoids shuffling the rows. With
    many strata, the rows are sorted by hash and numbered.
    """
    stratum = F.xxhash64(F.lit(0), *strata, *map(F.isnull, strata)).cast("string")
    hashed_df = df.withColumns(
        {"_stratum": stratum, "_draw": F.shiftrightunsigned(row_hash, 64 - _HASH_BITS)}
    )
    thresholds = _find_hash_thresholds(hashed_df.select("_stratum", "_draw"), borders)
    if thresholds is None:
        prepared_df = with_position(hashed_df, ["_draw"], strata)
        count_template = "(2 * group_size * {0.numerator} + {0.denominator}) div (2 * {0.denominator}L)"
        conditions = [
            f"position >= {' + '.join(map(count_template.format, border))}"
            for border in borders
        ]
    else:
        stratum_thresholds = F.try_element_at(
            nested_literal(thresholds, "map<string,array<long>>"), F.col("_stratum")
        )
        prepared_df, conditions = hashed_df.withColumn("_cuts", stratum_thresholds), [
            f"_draw >= _cuts[{i}]" for i in range(len(borders))
        ]
    return prepared_df.selectExpr(
        *map(quoted, df.columns),
        " + ".join(f"int({cond})" for cond in conditions) + " AS _part",
    )


def _find_hash_thresholds(
    hashes_df: DataFrame, borders: _SplitBoundaries
) -> dict[str, list[int]] | None:
    """Find, per stratum and boundary, a hash threshold with exactly that fraction of the stratum below it.

    Uses radix selection: each pass counts the hashes by their next few bits, restricted to the prefixes that
    still contain an unresolved threshold. Returns None if there are too many strata.
    """
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _count_hash_prefixes(
        hashes_df, shift, MAX_SEARCHED_STRATA << _BITS_PER_PASS
    )
    if len(histograms) > MAX_SEARCHED_STRATA:
        return None
    # Track each threshold as (lower bound on its hash, number of additional rows that must fall below it).
    thresholds = {
        (stratum, index): (
            0,
            sum(
                math.floor(share * sum(counts.values()) + Fraction(1, 2))
                for share in border
            ),
        )
        for stratum, counts in histograms.items()
        for index, border in enumerate(borders)
    }
    while True:
        thresholds = {
            key: _advance_threshold(*state, histograms.get(key[0], {}), shift)
            for key, state in thresholds.items()
        }
        unresolved_prefixes = [
            lower_bound >> shift
            for lower_bound, remaining in thresholds.values()
            if remaining
        ]
        if not unresolved_prefixes or not shift:
            return {
                stratum: [
                    thresholds[stratum, index][0] for index in range(len(borders))
                ]
                for stratum, _ in thresholds
            }
        candidates_df = hashes_df.filter(
            F.shiftright("_draw", shift).isin(unresolved_prefixes)
        )
        shift -= _BITS_PER_PASS
        histograms = _count_hash_prefixes(
            candidates_df,
            shift,
            len(thresholds) * MAX_SEARCHED_STRATA << _BITS_PER_PASS,
        )


def _count_hash_prefixes(
    hashes_df: DataFrame, shift: int, limit: int
) -> dict[str, dict[int, int]]:
    histograms: dict[str, dict[int, int]] = {}
    counts_df = hashes_df.groupBy("_stratum", F.shiftright("_draw", shift)).count()
    for stratum, prefix, count in sorted(counts_df.limit(limit + 1).collect()):
        histograms.setdefault(stratum, {})[prefix] = count
    return histograms


def _advance_threshold(
    lower_bound: int, remaining: int, counts: dict[int, int], shift: int
) -> tuple[int, int]:
    """Advance a threshold past consecutive prefixes as long as their row counts fit within ``remaining``."""
    for prefix, count in counts.items():
        if remaining and prefix >= lower_bound >> shift:
            if count > remaining:
                return prefix << shift, remaining
            lower_bound = (prefix + 1) << shift
            remaining = remaining - count
    return lower_bound, remaining


def _to_decimal_fractions(
    test_share: float, validation_share: float
) -> tuple[Decimal, Decimal]:
    """Validate the shares and convert them to decimals, since float error can shift a boundary by one row."""
    test, validation = (
        Decimal(str(round(share, 9))) for share in (test_share, validation_share)
    )
    if min(test, validation) < 0 or test + validation >= 1:
        raise ValueError(
            "Held-out shares must not be negative and must leave rows to train on"
        )
    return test, validation
