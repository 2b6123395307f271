"""Near-duplicate detection with a Chosen Path similarity join over MinHash tokens.

1. Documents with identical shingle sets are deduplicated, with the smallest id as the representative.
2. Every representative is assigned to first-level nodes in every tree. Those that share too few nodes with other
   documents are assumed to have no near-duplicate and are pruned. The rest are the candidates.
3. Nodes with largely the same members are grouped into a bundle, so each text is shuffled a few times rather than
   once per tree. A task branches its bundles' nodes until they are small, then compares their members exhaustively on
   the full shingle sets. It emits only enough edges to span each group, never all pairs. An oversized bundle is split
   into its individual nodes.
4. A node that is too large for one task is first compared in random chunks. While it still contains several groups it
   is branched with further shuffles, and if it remains oversized it is compared across a grid of tasks.
5. The groups are the connected components of all edges.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.frames import (
    require_columns,
    repartition_small_scan,
    repartition_by_keys,
)
from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.llm.chosen_paths import (
    MAX_DEPTH,
    N_TOKENS,
    Forest,
    SimilarityLinker,
    compute_shingle_sets,
)
from threshfold.llm.components import connected_components
from threshfold.llm.shuffles import (
    salted_join,
    materialize,
    rebatch_by_group,
    with_group_min,
)
from threshfold.llm.texts import SLICE_BYTES, Texts, iter_bounded_slices, to_utf8_bytes
from threshfold.operators.batches import to_list_array
from threshfold.operators.joins import join_lookup
from threshfold.operators.ordering import top_k_per_group

TASK_BYTES = 16 << 20
# Estimated per-document overhead in a task, in addition to the text itself.
_OVERHEAD_BYTES = 1024
# Bundle size limit, as a multiple of the node size limit. A single grid cell is already about twice the node limit.
_NODES_PER_BUNDLE = 3


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.9999,
    task_bytes: int = TASK_BYTES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per document with ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``
    (whether the document has that id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``. There are no
    false positives. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. A node whose documents exceed ``task_bytes`` is split across tasks.

    Null, empty and blank texts have no shingles and match nothing; long texts are not truncated. Rows with the same
    ``doc_id`` count as one document, and if their texts differ the one with the smallest hash is used. Rows with a
    null id cannot be distinguished and are dropped. Empty input gives an empty result. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    if shingle_words < 1 or not 50 <= percent <= 100 or not 0 < recall < 1:
        raise ValueError(
            "Give at least one word per shingle, a percent from 50 to 100 and a recall between 0 and 1"
        )
    forest = Forest.for_recall(percent, recall, seed)
    texts = (
        repartition_small_scan(docs)
        .filter("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    summaries = top_k_per_group(
        _summaries(texts, forest, shingle_words), ["doc_id"], ["version"], 1, "rank"
    )
    summaries = materialize(summaries, "sketches")
    exact_groups = with_group_min(
        summaries.filter("n_shingles > 0").select("doc_id", "digest"),
        "digest",
        "doc_id",
        "first",
    )
    exact_groups = materialize(exact_groups.drop("digest"), "classes")

    representatives = summaries.join(
        exact_groups.filter("doc_id = first").select("doc_id").hint("shuffle_hash"),
        "doc_id",
    )
    candidates = materialize(
        _find_candidate_documents(representatives, forest.min_shared_roots), "suspects"
    ).hint("shuffle_hash")
    candidates = materialize(
        texts.join(candidates, ["doc_id", "version"]).dropDuplicates(
            ["doc_id", "version"]
        ),
        "texts",
    )
    edges = _SimilarityJoin(candidates, forest, shingle_words, task_bytes).links()

    members = salted_join(
        exact_groups,
        connected_components(edges).toDF("first", "smallest"),
        "first",
        ["doc_id"],
        "left",
    )
    groups = summaries.select("doc_id", "n_shingles").join(members, "doc_id", "left")
    groups = groups.select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "first", "doc_id").alias("component_id"),
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row for the smallest id in each group, plus all rows with a null id. Preserves the input columns."""
    kept_ids = (
        find_near_duplicate_groups(docs, shingle_words, percent)
        .filter("kept")
        .select("doc_id")
    )
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(to_utf8_bytes()).alias("version"),
        F.struct("*"),
    )
    rows = rows.toDF("doc_id", "version", "row").join(
        kept_ids.hint("shuffle_hash"), "doc_id"
    )
    return (
        top_k_per_group(rows, ["doc_id"], ["version"], 1, "rank")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def split_oversized_bundles(members: DataFrame, max_weight: int) -> DataFrame:
    """Split each ``bundle`` whose distinct documents total more than ``max_weight`` into one bundle per ``node``."""
    documents = members.select("bundle", "doc_id", "weight").distinct()
    oversized = (
        documents.groupBy("bundle")
        .agg((F.sum("weight") > max_weight).alias("is_heavy"))
        .filter("is_heavy")
    )
    bundle_id = F.expr("if(is_heavy, xxhash64(bundle, node), bundle)")
    return (
        join_lookup(members, oversized, ["bundle"], "left")
        .withColumn("bundle", bundle_id)
        .drop("is_heavy")
    )


def _summaries(texts: DataFrame, forest: Forest, shingle_words: int) -> DataFrame:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(Texts.of(batch["text"]).offsets):
                shingle_sets = list(
                    compute_shingle_sets(batch["text"][row_slice], shingle_words)
                )
                nodes, sketches = forest.summarize(shingle_sets)
                columns = {
                    name: batch[name][row_slice] for name in ("doc_id", "version")
                } | {
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "nodes": to_list_array(nodes),
                    "sketch": list(map(bytes, sketches)),
                }
                yield pa.record_batch(columns)

    schema = "doc_id long, version long, n_shingles long, digest binary, nodes array<long>, sketch binary"
    return texts.mapInArrow(summarize, schema)


def _find_candidate_documents(documents: DataFrame, min_shared: int) -> DataFrame:
    """Return the documents that share at least ``min_shared`` of their first-level nodes with other documents."""
    members = documents.select("doc_id", F.explode("nodes").alias("node"))
    node_sizes = members.groupBy("node").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    singleton_counts = (
        node_sizes.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("n_alone"))
    )
    candidates = documents.join(singleton_counts, "doc_id", "left").filter(
        f"size(nodes) - coalesce(n_alone, 0) >= {min_shared}"
    )
    return candidates.select("doc_id", "version", "nodes", "sketch")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over the materialized candidate documents in ``suspects``.

    Members of a node with the same ``label`` are already known to be connected.
    """

    suspects: DataFrame
    forest: Forest
    shingle_words: int
    task_bytes: int

    def links(self) -> DataFrame:
        """Return edges (pairs of ids) that span every near-duplicate group."""
        weight_expr = f"length(text) + {_OVERHEAD_BYTES} AS weight"
        members = self.suspects.selectExpr(
            "doc_id",
            "doc_id AS label",
            weight_expr,
            "1 AS depth",
            "explode(nodes) AS node",
        )
        within_limit, oversized = self._open_nodes(members)
        if oversized.isEmpty():
            return self._link(within_limit)
        edges = self._link(within_limit.unionByName(self._chunks(oversized)))
        labelled = oversized.join(connected_components(edges), "doc_id", "left")
        within_limit, oversized = self._open_nodes(
            labelled.withColumn("label", F.coalesce("component_id", "doc_id"))
        )
        levels = [within_limit]
        while len(levels) < MAX_DEPTH and not oversized.isEmpty():
            within_limit, oversized = self._open_nodes(self._descend(oversized))
            levels.append(within_limit)
        return edges.union(
            self._link(reduce(DataFrame.unionByName, [*levels, self._grid(oversized)]))
        )

    def _open_nodes(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members of nodes with multiple labels, split into nodes that fit one task and oversized nodes.

        A node's ``bundle`` is the MinHash of its members, so nodes of the same near-duplicate group usually share it.
        """
        members = members.select("doc_id", "label", "weight", "depth", "node")
        node_stats = members.groupBy("node").agg(
            F.ceil(F.sum("weight") / self.task_bytes).alias("n_tasks"),
            F.min(F.xxhash64("doc_id")).alias("bundle"),
            F.min("doc_id").alias("oldest"),
            (F.min("label") < F.max("label")).alias("is_open"),
        )
        members = materialize(
            salted_join(
                members,
                node_stats.filter("is_open").drop("is_open"),
                "node",
                ["doc_id"],
            ),
            "nodes",
        )
        return members.filter("n_tasks = 1"), members.filter("n_tasks > 1")

    def _descend(self, members: DataFrame) -> DataFrame:
        forest = self.forest

        def assign_child_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sketches = Texts.of(batch["sketch"]).data.reshape(-1, N_TOKENS)
                row_indices, children = forest.children(
                    batch["node"].to_numpy(), sketches, np.arange(batch.num_rows)
                )
                yield batch.drop_columns(["node", "sketch"]).take(
                    row_indices
                ).append_column("node", pa.array(children))

        parents = members.selectExpr(
            "doc_id", "label", "weight", "depth + 1 AS depth", "node"
        )
        return parents.join(
            self.suspects.select("doc_id", "sketch"), "doc_id"
        ).mapInArrow(assign_child_nodes, parents.schema)

    def _chunks(self, members: DataFrame) -> DataFrame:
        """Split nodes into random task-sized chunks, replicating the member with the smallest id to every chunk.

        Half of the nodes use a different hash salt, so that the groups found in different chunks overlap.
        """
        chunk_expr = "array(pmod(xxhash64(doc_id, pmod(node, 2)), n_tasks))"
        return _explode_to_cells(
            members,
            F.expr(f"if(doc_id = oldest, sequence(0, n_tasks - 1), {chunk_expr})"),
        )

    def _grid(self, members: DataFrame) -> DataFrame:
        """Partition leaves into a grid where each member outside the dominant label shares a cell with every member.

        The dominant label is the one with the largest total weight in the leaf. Its members are replicated only once
        per grid row, so a huge group with a few other members is copied only once.
        """
        label_weights = members.groupBy("node", "label").agg(
            F.sum("weight").alias("weight")
        )
        leaves = label_weights.groupBy("node").agg(
            F.max(F.struct("weight", "label"))["label"].alias("heaviest"),
            F.ceil((F.sum("weight") - F.max("weight")) / self.task_bytes).alias(
                "height"
            ),
        )
        column_cells = "transform(sequence(0, height - 1), row -> row * n_tasks + pmod(xxhash64(doc_id), n_tasks))"
        row_cells = "transform(sequence(0, n_tasks - 1), column -> pmod(xxhash64(doc_id), height) * n_tasks + column)"
        cells = F.expr(
            f"if(label = heaviest, {column_cells}, array_union({column_cells}, {row_cells}))"
        )
        return _explode_to_cells(
            salted_join(members, leaves, "node", ["doc_id"]), cells, "height"
        ).drop("heaviest", "height")

    def _link(self, members: DataFrame) -> DataFrame:
        """Co-locate each bundle's texts in one task, branch its nodes, and materialize the resulting edges."""
        forest = self.forest
        shingle_words = self.shingle_words

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches, "bundle", "text", SLICE_BYTES):
                doc_ids, first_indices, doc_indices = np.unique(
                    batch["doc_id"].to_numpy(), return_index=True, return_inverse=True
                )
                documents = batch.take(first_indices)
                nodes = batch["nodes"].combine_chunks()
                shingle_sets = list(
                    compute_shingle_sets(documents["text"], shingle_words)
                )
                linker = SimilarityLinker(
                    shingle_sets, documents["label"].to_numpy(), forest.percent
                )
                row_indices = nodes.value_parent_indices().to_numpy()
                sketches = Texts.of(documents["sketch"]).data.reshape(-1, N_TOKENS)
                depths = batch["depth"].to_numpy()
                forest.grow(
                    nodes.flatten().to_numpy(),
                    depths[row_indices],
                    doc_indices[row_indices],
                    sketches,
                    linker,
                )
                yield pa.record_batch(
                    list(doc_ids[np.array(linker.links, np.int64).reshape(-1, 2).T]),
                    ["one", "other"],
                )

        members = split_oversized_bundles(members, _NODES_PER_BUNDLE * self.task_bytes)
        bundled = members.groupBy("doc_id", "label", "depth", "bundle").agg(
            F.collect_list("node").alias("nodes")
        )
        with_texts = bundled.join(
            self.suspects.select("doc_id", "text", "sketch"), "doc_id"
        )
        by_bundle = repartition_by_keys(with_texts, "bundle").sortWithinPartitions(
            "bundle"
        )
        return materialize(
            by_bundle.mapInArrow(find_edges, "one long, other long").distinct(), "links"
        )


def _explode_to_cells(
    members: DataFrame, cells: Column, *layout_cols: str
) -> DataFrame:
    """Replicate each member to its ``cells``, giving every cell its own node id and bundle id."""
    exploded = members.withColumn("cell", F.explode(cells))
    bundle_id = F.xxhash64(
        "bundle", "cell", "n_tasks", F.pmod("node", F.lit(2)), *layout_cols
    )
    return exploded.withColumns(
        {"bundle": bundle_id, "node": F.xxhash64("node", "cell")}
    ).drop("cell")
