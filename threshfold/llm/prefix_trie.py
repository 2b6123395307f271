"""Build a trie of conversation prefixes to measure the savings from prefix caching or shared-prefix training.

Conversations are sorted by their turn digests so that those sharing a prefix are adjacent, and each row is annotated
with the length of its longest common prefix (LCP) with the previous row. A prefix of length k then corresponds to a
contiguous interval in which adjacent rows have an LCP of at least k. The bounds of each interval are found
independently, by binary search over a sparse table of LCP minima, with no stack or tree traversal. Every node metric
is a sum or minimum over the node's interval.

The data per task is bounded in two ways:

- Sorted rows are partitioned into blocks, each with its own sparse table. When an interval reaches a block boundary,
  the search continues in a table of per-block minima to find the block where it starts. That block is part of the key
  used to merge the node's partial aggregates.
- Conversations are split into segments with a bounded number of turns. Each segment's path starts with a *stem*, the
  digest of all preceding turns, so only segments under the same node can share a prefix.

Turns are compared by 128-bit digest, and text is not shuffled except to break ordering ties.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshfold.frames import require_columns
from threshfold.llm.range_minimum import SparseTable
from threshfold.llm.shuffles import get_shuffle_partitions, materialize
from threshfold.llm.texts import sizes_to_offsets, segmented_arange
from threshfold.operators.joins import join_lookup
from threshfold.operators.ordering import running_totals, with_position

SEGMENT_TURNS = 128
BLOCK_ROWS = 8192
# Limits the broadcast of per-block minima to 4 MB. Blocks grow beyond BLOCK_ROWS if needed to stay within this count.
MAX_BLOCKS = 1 << 20

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_ID_TYPE = "struct<block:long,first_row:long,length:long>"
_PARTIAL_NODE_SCHEMA = f"""block long, node {_NODE_ID_TYPE}, is_cut boolean, conv_id long, depth long, parent {_NODE_ID_TYPE}, parent_conv_id long,
             n_tokens long, n_convs long, n_children long, n_leaves long, saved_tokens long, is_stem boolean,
             members array<long>"""


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames, with each node keyed by its minimum member ``conv_id`` and its ``depth``.

    ``nodes`` has one row per distinct prefix, with ``parent_conv_id`` (null for the root), the ``n_tokens`` of its
    last turn, its member count ``n_convs`` and ``n_children``. ``n_leaves`` and ``saved_tokens`` are totals over the
    subtree, including the node itself; each node saves ``n_tokens * (n_convs - 1)`` tokens.

    ``ends`` lists the ``members`` that end at each node, in ascending order. Long lists are split across rows.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    segment_turns: int = SEGMENT_TURNS,
    block_rows: int = BLOCK_ROWS,
) -> PrefixTrie:
    """Build the trie of (``role``, ``text``) sequences from the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may include additional ``conv_id`` values with no turns; these end at the root. ``tokens`` is
    the token count of a turn and defaults to the number of code points in its text.

    A null role or text is treated as empty, and a null token count as 0. Text is never truncated. A null ``turn``
    sorts first. Ties are broken by role, then text, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped. If there are no conversations, the trie is empty and has no root. Other columns are
    ignored, regardless of their names.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"])
    if segment_turns < 1 or block_rows < 1:
        raise ValueError("segment_turns and block_rows must be at least 1")
    numbered_turns = _number_turns(
        turns, F.length("text") if tokens is None else tokens
    )
    segments = _build_segments(
        numbered_turns,
        numbered_turns if conversations is None else conversations,
        segment_turns,
    )
    lcp_df = materialize(
        _add_lcp_with_previous(with_position(segments, ["path", "conv_id"])),
        "common-prefixes",
    )
    return _merge_partial_nodes(
        materialize(_compute_partial_nodes(lcp_df, block_rows), "trie-parts")
    )


def _number_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    """Compute each turn's ``digest``, ``n_tokens`` and zero-based ``place``. Text is shuffled only to break ties."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    n_tokens = F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens")
    turns = turns.select(
        F.col("conv_id").cast("long"), "turn", role, text, n_tokens
    ).filter("conv_id IS NOT NULL")
    duplicate_keys = turns.groupBy("conv_id", "turn").count().filter("count > 1")
    hashed_turns = join_lookup(
        turns, duplicate_keys, ["conv_id", "turn"], "left"
    ).selectExpr(
        "conv_id",
        "turn",
        "if(count > 1, struct(role, text), NULL) AS tie_break",
        "substr(unhex(sha2(concat(octet_length(role), ':', role, text), 256)), 1, 16) AS digest",
        "n_tokens",
        "1L AS n",
    )
    numbered_turns = running_totals(
        hashed_turns, ["turn", "tie_break"], ["n"], ["conv_id"]
    )
    return numbered_turns.selectExpr(
        "conv_id", "n_running - 1 AS place", "digest", "n_tokens"
    )


def _build_segments(
    numbered_turns: DataFrame, conversations: DataFrame, segment_turns: int
) -> DataFrame:
    """Return one row per segment with its stem depth (``base``), digests (``path``) and token counts (``sizes``).

    A full segment is always followed by another, possibly empty, so only a conversation's last segment is partial.
    """
    base = F.expr(f"place - place % {segment_turns} AS base")
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(place, digest, n_tokens))) AS turns"
    )
    segments = numbered_turns.groupBy("conv_id", base).agg(sorted_turns)
    cumulative_window = Window.partitionBy("conv_id").orderBy("base")
    prefix_hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "base", "turns.digest")).over(
            cumulative_window
        )
        for salt in range(2)
    ]
    stems = segments.filter(F.size("turns") == segment_turns).select(
        "conv_id",
        (F.col("base") + segment_turns).alias("base"),
        F.concat_ws(",", *prefix_hashes).alias("stem"),
    )
    roots = (
        conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS base", "'' AS stem"
        )
        .na.drop()
        .distinct()
    )
    return segments.join(stems.union(roots), ["conv_id", "base"], "full").selectExpr(
        "conv_id",
        "base",
        "array(binary(nvl(stem, ''))) || nvl(turns.digest, array()) AS path",
        "array(0L) || nvl(turns.n_tokens, array()) AS sizes",
        f"nvl(size(turns), 0) < {segment_turns} AS is_last",
    )


def _add_lcp_with_previous(sorted_segments: DataFrame) -> DataFrame:
    """Replace ``path`` with its ``lcp``, ``shared`` tokens and branch flag ``forks``, relative to the previous row."""
    previous_df = sorted_segments.selectExpr(
        "position + 1 AS position", "path AS previous"
    ).hint("merge")
    matches_expr = "zip_with(path, nvl(previous, array()), (ours, theirs) -> ours <=> theirs) || array(false)"
    return sorted_segments.join(previous_df, "position", "left").selectExpr(
        "position",
        "conv_id",
        "base",
        "sizes",
        "is_last",
        f"int(array_position({matches_expr}, false)) - 1 AS lcp",
        "aggregate(slice(sizes, 1, lcp), 0L, (total, n) -> total + n) AS shared",
        "bigint(lcp > 0 AND lcp < size(previous)) AS forks",
    )


def _compute_partial_nodes(lcp_df: DataFrame, block_rows: int) -> DataFrame:
    """Partition the rows into blocks and compute each node's partial aggregates per block."""
    n_rows = lcp_df.count()
    block_rows = max(
        1,
        min(block_rows, -(-n_rows // get_shuffle_partitions(lcp_df))),
        -(-n_rows // MAX_BLOCKS),
    )
    lcp_df = lcp_df.withColumn("block", F.expr(f"position div {block_rows}"))
    block_minima = (
        lcp_df.groupBy("block")
        .agg(F.min("lcp").alias("lcp"))
        .toArrow()
        .sort_by("block")["lcp"]
        .to_numpy()
    )
    broadcast_minima = lcp_df.sparkSession.sparkContext.broadcast(block_minima)

    # A conversation's later segments count toward the subtree totals of every node on its earlier segments' paths.
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("base"))
    descendant_totals = lcp_df.filter("base > 0").select(
        "conv_id",
        F.lead("base", default=0).over(suffix_window).alias("base"),
        *[
            F.sum(name).over(suffix_window).alias(f"deeper_{name}")
            for name in ("shared", "forks")
        ],
    )
    blocks = (
        lcp_df.join(descendant_totals.hint("merge"), ["conv_id", "base"], "left")
        .fillna(0)
        .groupBy("block")
    )
    return blocks.applyInArrow(
        lambda block: _compute_block_nodes(
            block.sort_by("position"), broadcast_minima.value
        ),
        _PARTIAL_NODE_SCHEMA,
    )


def _compute_block_nodes(block: pa.Table, block_minima: np.ndarray) -> pa.Table:
    """Return one row per distinct prefix in a block, aggregated over its members in that block."""
    block_id = block["block"][0].as_py()
    lcp = block["lcp"].to_numpy()
    conv_ids = block["conv_id"].to_numpy()
    sizes = block["sizes"].combine_chunks()
    path_lengths = sizes.value_lengths().to_numpy().astype(np.int64)
    lcp_table = SparseTable(lcp)

    # Generate each row's candidate prefixes, from its LCP with the previous row up to its full path.
    min_length = np.maximum(np.append(0, lcp[1:]), 1)
    row = np.repeat(np.arange(len(lcp)), path_lengths - min_length + 1)
    length = min_length[row] + segmented_arange(path_lengths - min_length + 1)
    first_row = lcp_table.reach_left(row + 1, length) - 1
    stop = lcp_table.reach_right(row + 1, length)
    starts_before_block = first_row < 0
    start = np.maximum(first_row, 0)
    is_cut = starts_before_block | (stop == len(lcp))
    start_block = np.full(len(row), block_id)
    if starts_before_block.any():
        start_block[starts_before_block] = (
            SparseTable(block_minima[:block_id]).reach_left(
                block_id, length[starts_before_block]
            )
            - 1
        )
    node_ids = pa.StructArray.from_arrays(
        [start_block, np.where(is_cut, -1, first_row), length],
        ["block", "first_row", "length"],
    )

    # Deduplicate: the candidate from an interval's first row is canonical, and the others map to it by interval start.
    canonical = np.flatnonzero(start == row)
    node_idx = np.searchsorted(
        canonical, np.searchsorted(row, start) + length - min_length[start]
    )
    children = canonical[(length[canonical] > 1) & ~starts_before_block[canonical]]
    terminals = np.flatnonzero(
        (length == path_lengths[row]) & block["is_last"].to_numpy()[row]
    )
    min_conv_id = SparseTable(conv_ids).minimum(start, stop)

    def sum_over_members(metric: str) -> np.ndarray:
        """Sum an adjacent-row metric per node, skipping the first member, and add all members' later-segment totals."""
        adjacent_sums, descendant_sums = (
            sizes_to_offsets(block[column].to_numpy())
            for column in (metric, f"deeper_{metric}")
        )
        return (
            adjacent_sums[stop]
            - adjacent_sums[first_row + 1]
            + descendant_sums[stop]
            - descendant_sums[start]
        )[canonical]

    token_offsets = sizes_to_offsets(sizes.flatten().to_numpy())
    path_start = sizes_to_offsets(path_lengths)[row]
    ancestor_tokens = token_offsets[path_start + length - 1] - token_offsets[path_start]
    is_stem = length[canonical] == 1
    return pa.table(
        {
            "block": np.full(len(canonical), block_id),
            "node": node_ids.take(canonical),
            "is_cut": is_cut[canonical],
            "conv_id": min_conv_id[canonical],
            "depth": (block["base"].to_numpy()[row] + length - 1)[canonical],
            "parent": node_ids.take(pa.array(canonical - 1, mask=is_stem)),
            "parent_conv_id": pa.array(min_conv_id[canonical - 1], mask=is_stem),
            "n_tokens": np.diff(token_offsets)[(path_start + length - 1)[canonical]],
            "n_convs": (stop - start)[canonical],
            "n_children": np.bincount(node_idx[children - 1], minlength=len(canonical)),
            "n_leaves": sum_over_members("forks") + ~starts_before_block[canonical],
            "saved_tokens": sum_over_members("shared")
            - ((stop - first_row - 1) * ancestor_tokens)[canonical],
            "is_stem": is_stem,
            "members": pa.ListArray.from_arrays(
                sizes_to_offsets(
                    np.bincount(node_idx[terminals], minlength=len(canonical))
                ),
                conv_ids[row[terminals]],
            ),
        }
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Merge partial aggregates of nodes that span blocks, and attach each stem's children to the node it represents."""
    boundary_nodes = partial_nodes.filter("is_cut")
    # A node's first block always contains a partial row for its parent too.
    parent_aggs = [
        F.min_by(name, "block").alias(name) for name in ("parent", "parent_conv_id")
    ]
    totals = boundary_nodes.groupBy("node", "depth", "is_stem").agg(
        *[F.min(name).alias(name) for name in ("block", "conv_id", "n_tokens")],
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        *parent_aggs,
    )
    min_conv_ids = boundary_nodes.select("block", "node").join(
        totals.selectExpr("node", "conv_id AS smallest"), "node"
    )

    def resolve_global_conv_id(
        df: DataFrame, node_col: str, conv_id_col: str
    ) -> DataFrame:
        joined = df.join(
            min_conv_ids.withColumnRenamed("node", node_col),
            ["block", node_col],
            "left",
        )
        return joined.withColumn(conv_id_col, F.coalesce("smallest", conv_id_col))

    merged_nodes = (
        partial_nodes.filter("NOT is_cut").select(*totals.columns).union(totals)
    )
    is_duplicate_stem = F.expr("is_stem AND depth > 0")
    stem_child_counts = merged_nodes.filter(is_duplicate_stem).selectExpr(
        "conv_id", "depth", "n_children AS n_below"
    )
    nodes = resolve_global_conv_id(
        merged_nodes.filter(~is_duplicate_stem), "parent", "parent_conv_id"
    ).join(stem_child_counts, ["conv_id", "depth"], "left")
    nodes = nodes.withColumn("n_children", F.coalesce("n_below", "n_children"))
    ends = resolve_global_conv_id(
        partial_nodes.filter("size(members) > 0"), "node", "conv_id"
    )
    key_cols = ["conv_id", "depth"]
    return PrefixTrie(
        nodes.select(*key_cols, "parent_conv_id", "n_tokens", *_SUM_COLUMNS),
        ends.select(*key_cols, "members"),
    )
