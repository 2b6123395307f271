"""Distributed connected components for graphs that do not fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.llm.shuffles import salted_join, materialize

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    links_df: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, the smallest id in its component. Those smallest ids get no row.

    ``links_df`` is a materialized table with two id columns. Edges point from the larger id to the smaller. Each task
    first contracts its partition of at most about ``edges_per_task`` edges into stars. Then, in each round of joins,
    every vertex moves its other edges to its smallest neighbour and shortcuts to that neighbour's smallest neighbour.
    This pointer jumping halves long chains (based on Liu and Tarjan, 2019). The edge count never increases, and the
    graph converges to one star per component.
    """
    partitioned_df = links_df.toDF("one", "other").repartition(
        max(1, math.ceil(links_df.count() / edges_per_task))
    )
    edges_df = materialize(
        partitioned_df.mapInArrow(
            _contract_local_components, "child long, parent long"
        ),
        "edges",
    )
    while not _is_star_forest(edges_df):
        min_parents_df = materialize(
            edges_df.groupBy("child").agg(F.min("parent").alias("smallest")), "parents"
        )
        grandparents_df = salted_join(
            min_parents_df,
            min_parents_df.toDF("smallest", "beyond"),
            "smallest",
            ["child"],
            "left",
        )
        shortcuts_df = grandparents_df.selectExpr(
            "child", "coalesce(beyond, smallest) AS parent"
        )
        other_edges_df = salted_join(
            edges_df, min_parents_df, "child", ["parent"]
        ).filter("parent != smallest")
        edges_df = materialize(
            shortcuts_df.union(other_edges_df.select("parent", "smallest")).distinct(),
            "edges",
        )
    return edges_df.toDF("doc_id", "component_id")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child vertex has exactly one incident edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "id")
    )
    vertices_df = endpoints_df.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_edges")
    )
    return vertices_df.filter("is_child = 1 AND n_edges > 1").count() == 0


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    ids, endpoints = np.unique(
        [column.to_numpy() for column in pa.Table.from_batches(batches)],
        return_inverse=True,
    )
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(ids))
    yield pa.record_batch({"child": ids[is_child], "parent": ids[parent[is_child]]})
