"""Shard linked documents by balanced label propagation (Ugander and Backstrom, 2013), using DataFrame operations.

Each pass uses a join to find the shard containing most of a document's neighbours, then accepts the best moves subject
to quotas that keep every shard within capacity. Unlinked documents fill the remaining capacity at the end, so shard
sizes differ by at most one row.

Single-document moves cannot relocate a whole group into a full shard, so initialization matters. Label propagation
first runs with one label per document and no quotas, and the detected communities are packed into shards sequentially.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.frames import require_columns, create_local_df
from threshfold.functions.columns import nested_literal
from threshfold.functions.randomness import DEFAULT_SEED, seeded_hash
from threshfold.llm.shuffles import (
    SPLITS_PER_PARTITION,
    hash_range_bucket,
    salted_join,
    get_shuffle_partitions,
    materialize,
    with_rank,
)
from threshfold.operators.ordering import with_position

# Quotas are computed per pair of shards, so this limit bounds the size of the quota table.
MAX_SHARDS = 1024
# Document counts keyed by (source shard, target shard).
MoveCounts = Mapping[tuple[int, int], int]


def build_group_edges(docs: DataFrame, key: str) -> DataFrame:
    """Return edges (``doc_id``, ``other_id``) from each document to the smallest id with the same non-null ``key``.

    This star topology connects a group with only one edge per member.
    """
    members = docs.select("doc_id", key).na.drop()
    groups = members.groupBy(key).agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    representatives = groups.filter("other_id < last_id").drop("last_id")
    return (
        salted_join(members, representatives, key, ["doc_id"])
        .filter("doc_id != other_id")
        .drop(key)
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    max_passes: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``shard`` and a contiguous per-shard ``slot``, so that few ``links`` (``doc_id``, ``other_id``) cross shards.

    Shard row counts differ by at most one regardless of the links, so a group larger than a shard is split.
    ``docs`` is read several times, so pass a materialized table.

    Links are undirected and deduplicated. Self-loops and links to null or unknown ids are ignored. Rows with a null
    or duplicate ``doc_id`` are treated as unlinked, and each gets a slot. Ties prefer the document's current shard,
    then the shard of the neighbour with the smallest id. Text content is not used. Empty input gives an empty
    result. Existing ``shard`` and ``slot`` columns are replaced, and all others pass through.
    """
    require_columns(docs, ["doc_id"])
    require_columns(links, ["doc_id", "other_id"])
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be from 1 to {MAX_SHARDS}")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    per_shard, remainder = divmod(rows.count(), n_shards)
    capacity = [per_shard + (shard < remainder) for shard in range(n_shards)]

    edges = materialize(_symmetrize_edges(links), "arcs")
    id_occurrences = edges.selectExpr("doc_id", "true AS is_link").union(
        rows.selectExpr("doc_id", "false")
    )
    counts = id_occurrences.groupBy("doc_id").agg(
        F.count_if("is_link").alias("n_links"), F.count("*").alias("n")
    )
    linked_docs = counts.filter("n_links > 0 AND n - n_links = 1").withColumn(
        "is_hub", F.col("n_links") > per_shard // 2
    )
    labels = materialize(
        _assign_initial_shards(
            _detect_communities(edges, linked_docs, max_passes), capacity, seed
        ),
        "shards",
    )
    labels, free_capacity = _propagate_shard_labels(
        edges, labels, capacity, max_passes, seed
    )

    # Treat unlinked documents as shard -1 so they are ranked in the same pass as each shard's linked documents.
    labelled = rows.join(labels, "doc_id", "left").fillna({"shard": -1})
    ranked = _with_random_rank(labelled, "shard", seed, "slot")
    cumulative_free = nested_literal(list(accumulate(free_capacity)), "array<long>")
    is_unlinked = F.col("shard") < 0
    unlinked_shard = F.size(F.filter(cumulative_free, lambda end: end <= F.col("rank")))
    unlinked_slot = (
        F.col("rank")
        - cumulative_free[unlinked_shard]
        + nested_literal(capacity, "array<long>")[unlinked_shard]
    )
    assignment_cols = {
        "shard": F.when(is_unlinked, unlinked_shard).otherwise(F.col("shard")),
        "slot": F.when(is_unlinked, unlinked_slot).otherwise(F.col("rank")),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in assignment_cols
    ]
    return ranked.withColumns(assignment_cols).select(
        *passthrough_cols, *assignment_cols
    )


def compute_move_quotas(
    requested: MoveCounts, favoured: MoveCounts, room: Sequence[int]
) -> Counter:
    """Return how many ``requested`` moves to accept per shard pair, given each shard's free capacity (``room``).

    Moves that form a cycle of shards need no free capacity, so swaps and then longer cycles are accepted first. Free
    capacity goes to the ``favoured`` subset of moves before the rest, so that the neighbours of one large hub cannot
    starve small groups. Capacity released by outgoing moves is reused.
    """
    quotas = Counter(
        {route: min(n, requested.get(route[::-1], 0)) for route, n in requested.items()}
    )
    quotas = quotas + _find_cyclic_moves(Counter(requested) - quotas)
    room = list(room)
    for requests in (favoured, favoured, requested, requested):
        for (source, target), n in sorted(requests.items()):
            n_accepted = max(0, min(n - quotas[source, target], room[target]))
            quotas[source, target] += n_accepted
            room[source], room[target] = (
                room[source] + n_accepted,
                room[target] - n_accepted,
            )
    return +quotas


def _find_cyclic_moves(requested: Counter) -> Counter:
    """Return the moves that form cycles, saturating each cycle found by depth-first search until none remain."""
    flow, adjacency = Counter(), defaultdict(list)
    for source, target in sorted(requested):
        adjacency[source].append(target)
    for start in list(adjacency):
        path = [start]
        while path:
            successors = adjacency[path[-1]]
            if not successors:
                path.pop()
            elif (
                flow[path[-1], successors[-1]] == requested[path[-1], successors[-1]]
                or not adjacency[successors[-1]]
            ):
                successors.pop()
            elif successors[-1] in path:
                cycle_start = path.index(successors[-1])
                cycle = list(pairwise([*path[cycle_start:], successors[-1]]))
                flow.update(
                    dict.fromkeys(
                        cycle, min(requested[route] - flow[route] for route in cycle)
                    )
                )
                del path[cycle_start + 1 :]
            else:
                path.append(successors[-1])
    return flow


def _detect_communities(
    edges: DataFrame, linked_docs: DataFrame, max_passes: int
) -> DataFrame:
    """Iteratively give each document the most frequent ``community`` of itself and its neighbours (smallest on ties)."""
    labels = materialize(
        linked_docs.selectExpr("doc_id", "is_hub", "doc_id AS community"), "communities"
    )
    for _ in range(max_passes):
        neighbour_labels = salted_join(
            edges,
            labels.selectExpr("doc_id AS neighbour", "community"),
            "neighbour",
            ["doc_id"],
        )
        votes = neighbour_labels.select("doc_id", "community").union(
            labels.select("doc_id", "community")
        )
        vote_counts = votes.groupBy("doc_id", "community").count().groupBy("doc_id")
        best_labels = labels.join(
            vote_counts.agg(
                F.expr("min(struct(-count, community)).community AS chosen")
            ),
            "doc_id",
        )
        labels = best_labels.selectExpr(
            "doc_id",
            "is_hub",
            "chosen != community AS has_moved",
            "chosen AS community",
        )
        labels = materialize(labels, "communities")
        if labels.filter("has_moved").isEmpty():
            break
    return labels


def _assign_initial_shards(
    members: DataFrame, capacity: Sequence[int], seed: int
) -> DataFrame:
    """Pack communities into shards, largest first, filling every shard to the same fraction of its capacity."""
    with_sizes = salted_join(
        members, members.groupBy("community").count(), "community", ["doc_id"]
    )
    ordered = with_position(
        with_sizes,
        [F.desc("count"), seeded_hash(["community"], seed, "deal"), "doc_id"],
    )
    scaled_position = F.expr(
        f"CAST(position AS DECIMAL(18)) * {sum(capacity)} div group_size"
    )
    shard = F.size(
        F.filter(
            nested_literal(list(accumulate(capacity)), "array<long>"),
            lambda end: end <= F.col("place"),
        )
    )
    return ordered.withColumn("place", scaled_position).select(
        "doc_id", shard.alias("shard"), "is_hub"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    edges = links.filter("doc_id != other_id").selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id)"
    )
    return edges.toDF("doc_id", "neighbour").distinct()


def _propagate_shard_labels(
    edges: DataFrame,
    labels: DataFrame,
    capacity: Sequence[int],
    max_passes: int,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    """Return the final shard of every linked document and the free capacity of each shard."""
    shard_sizes = dict(labels.groupBy("shard").count().collect())
    free_capacity = [
        size - shard_sizes.get(shard, 0) for shard, size in enumerate(capacity)
    ]
    n_shards = len(capacity)
    was_idle = False
    for iteration in range(max_passes):
        moves = materialize(
            _propose_moves(edges, labels, follow_older=iteration % 2 == 0), "moves"
        )
        routes = moves.groupBy("shard", "target").agg(
            *map(F.count_if, ["is_due", F.expr("is_due AND NOT to_hub")])
        )
        routes, moves = routes.collect(), moves.filter("is_due")
        requested, favoured = (
            {route[:2]: route[column] for route in routes if route[column]}
            for column in (2, 3)
        )
        quotas = compute_move_quotas(requested, favoured, free_capacity)
        if not routes or (was_idle and not quotas):
            break
        was_idle = not quotas
        if quotas:
            accepted_moves = (
                moves
                if quotas == requested
                else _select_moves_within_quotas(moves, quotas, n_shards, seed)
            )
            with_targets = labels.join(
                accepted_moves.select("doc_id", "target"), "doc_id", "left"
            )
            labels = materialize(
                with_targets.selectExpr(
                    "doc_id", "coalesce(target, shard) AS shard", "is_hub"
                ),
                "shards",
            )
        for (source, target), n in quotas.items():
            free_capacity[source], free_capacity[target] = (
                free_capacity[source] + n,
                free_capacity[target] - n,
            )
    return labels, free_capacity


def _propose_moves(
    edges: DataFrame, labels: DataFrame, follow_older: bool
) -> DataFrame:
    """Return each document's best ``target`` shard, if moving there has a positive ``gain`` in intra-shard edges.

    ``is_due`` marks the moves eligible in this pass. Passes alternate between moving documents toward neighbours with
    smaller ids and toward those with larger ids. Otherwise two neighbours would swap shards indefinitely.
    """
    votes = salted_join(
        edges, labels.toDF("neighbour", "target", "to_hub"), "neighbour", ["doc_id"]
    )
    vote_counts = votes.groupBy("doc_id", "target").agg(
        F.count("*").alias("votes"),
        F.min("neighbour").alias("first"),
        F.bool_and("to_hub").alias("to_hub"),
        F.bool_or((F.col("neighbour") < F.col("doc_id")) == follow_older).alias(
            "is_due"
        ),
    )
    preference = F.expr("struct(NOT is_due, -votes, first) AS preference")
    options = F.collect_list(
        F.struct(preference, "target", "votes", "is_due", "to_hub")
    ).alias("options")
    candidates = vote_counts.groupBy("doc_id").agg(options).join(labels, "doc_id")
    candidates = candidates.selectExpr(
        "*",
        "coalesce(get(filter(options, o -> o.target = shard), 0).votes, 0) AS at_home",
    )
    candidates = candidates.selectExpr(
        "*", "array_min(filter(options, o -> o.votes > at_home)) AS best"
    )
    moves = candidates.filter("best IS NOT NULL").selectExpr(
        "doc_id", "shard", "best.*", "best.votes - at_home AS gain"
    )
    return moves.drop("preference", "votes")


def _select_moves_within_quotas(
    moves: DataFrame, quotas: Counter, n_shards: int, seed: int
) -> DataFrame:
    """Select moves up to each shard pair's quota, preferring non-hub moves and then the highest gain."""
    quota_rows = [
        (source * n_shards + target, n) for (source, target), n in quotas.items()
    ]
    quota_df = F.broadcast(
        create_local_df(moves.sparkSession, quota_rows, "route int, quota long")
    )
    with_quotas = moves.withColumn(
        "route", F.col("shard") * n_shards + F.col("target")
    ).join(quota_df, "route")
    ranked = _with_random_rank(
        with_quotas, "route", seed, "admit", first_by=F.struct("to_hub", -F.col("gain"))
    )
    return ranked.filter("rank < quota")


def _with_random_rank(
    df: DataFrame,
    group_col: str,
    seed: int,
    purpose: str,
    first_by: Column | None = None,
) -> DataFrame:
    doc_hash = seeded_hash(["doc_id"], seed, purpose)
    bucket = hash_range_bucket(
        doc_hash, SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    )
    return with_rank(
        df,
        group_col,
        bucket if first_by is None else F.struct(first_by, bucket),
        [doc_hash, "doc_id"],
        "rank",
    )
