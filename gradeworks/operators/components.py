"""Connected components of a graph partitioned into disjoint blocks, any of which may be very large."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.columns import record
from gradeworks.operators.joins import join_lookup
from gradeworks.operators.skew import map_bounded_groups, split_skewed_groups
from gradeworks.storage import materialize


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label every ``node`` of an edge list with its ``component``, identified by one of the component's nodes.

    ``edges`` has columns ``block``, ``node`` and ``other``, and no node occurs in two blocks. A block whose
    edges fit in one task is solved in that task. Larger blocks are reduced by randomised contraction (Boegeholz,
    Brand and Todor, 2020) until they fit, which takes a logarithmic number of steps on any graph.
    """
    unskewed_df, skewed_df = split_skewed_groups(materialize(edges), ["block"])
    schema = edges.select("node", F.col("node").alias("component")).schema
    components_df = map_bounded_groups(
        unskewed_df, ["block"], [], _find_components_in_batch, schema
    )
    if skewed_df is None:
        return components_df
    leaders_df = materialize(_leaders(skewed_df, seed))
    contracted_df = connected_components(
        _contract_edges(skewed_df, leaders_df), seed + 1
    ).withColumnRenamed("node", "leader")
    members_df = join_lookup(leaders_df, materialize(contracted_df), ["leader"])
    return components_df.union(
        members_df.select("node", F.coalesce("component", "leader"))
    )


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Find the lowest node in each node's component, in memory. ``edges`` is a 2 x m array of zero-based nodes."""
    root = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        # Union-find: link the higher root of every edge to the lower one, then compress the paths.
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = [
        record(draw=F.xxhash64(F.lit(seed), endpoint), node=endpoint)
        for endpoint in ("node", "other")
    ]
    candidates_df = edges.select(
        F.explode(F.array("node", "other")).alias("end"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates_df.groupBy(F.col("end").alias("node")).agg(
        F.min("offer")["node"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("node", "other"):
        edges = (
            join_lookup(edges, leaders_df.toDF(endpoint, "leader"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    sorted_endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return edges.filter("node <> other").select("block", *sorted_endpoints).distinct()


def _find_components_in_batch(edges: pa.Table, offsets: np.ndarray) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["node"].chunks, *edges["other"].chunks]
    ).dictionary_encode()
    root = find_component_roots(
        len(endpoints.dictionary), endpoints.indices.to_numpy().reshape(2, offsets[-1])
    )
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
