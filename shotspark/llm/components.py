"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from shotspark.functions.values import alias_columns
from shotspark.operators.joins import salted_join
from shotspark.storage import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
    scratch_scope,
)

EDGES_PER_TASK = 2**18


def connected_components(
    edge_list: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``doc_id`` in a two-column edge list with the smallest id reachable from it.

    The label is returned as ``component_id``. The smallest id of a component has no output row.

    Each task first contracts its local edges into stars. Every iteration then connects a node's
    smaller neighbours to the smallest of them, and shortcuts each edge to the smallest neighbour of
    its smaller endpoint, until only stars remain. These are the small-star and large-star
    operations of Kiveris et al. (2014), which halve the length of long chains.
    """
    endpoints = alias_columns(
        doc_id=greatest(*edge_list.columns), lower=least(*edge_list.columns)
    )
    input_edges, metrics = materialize_with_metrics(
        edge_list.select(*endpoints).filter("doc_id != lower")
    )
    partitioned_edges = input_edges.repartition(metrics["rows"] // links_per_task + 1)
    edges = materialize(
        partitioned_edges.mapInArrow(_contract_to_stars, "doc_id bigint, lower bigint")
    )
    drop_materialized(input_edges)
    while True:
        with scratch_scope(edge_list.sparkSession) as materialize_output:
            nodes = edges.groupBy("doc_id").agg(
                *alias_columns(lowest=F.min("lower"), links=count("*"))
            )
            nodes = materialize(nodes)
            next_hops = nodes.selectExpr("doc_id AS lowest", "lowest AS onward")
            non_root_parents = next_hops.join(
                nodes.select("lowest").distinct(), "lowest"
            ).select("lowest")
            if (
                nodes.filter("links > 1")
                .select("lowest")
                .union(non_root_parents)
                .isEmpty()
            ):
                return edges.withColumnRenamed("lower", "component_id")
            small_star_edges = salted_join(
                edges, nodes, ["doc_id"], key_rows="links"
            ).selectExpr("if(lower = lowest, doc_id, lower) AS doc_id", "lowest")
            large_star_edges = salted_join(
                small_star_edges, next_hops, ["lowest"], "left"
            )
            large_star_edges = large_star_edges.selectExpr(
                "doc_id", "coalesce(onward, lowest) AS lower"
            )
            edges, previous_edges = (
                materialize_output(large_star_edges.distinct()),
                edges,
            )
        drop_materialized(previous_edges)


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest id in its component, in memory. Node ids start at 0."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        ids, endpoints = np.unique(
            np.array(pa.concat_batches(batches).columns), return_inverse=True
        )
        root_ids = ids[local_connected_components(len(ids), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"doc_id": ids, "lower": root_ids}).filter(
            ids != root_ids
        )
