"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so neither a component nor a neighbourhood has to fit in
one task, and a chain of n nodes takes about log n iterations. Each task first converts bounded
chunks of edges to stars locally, which saves iterations for nodes connected within a chunk.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.arrays import combine_locally
from tickloom.operators.groups import max_group_rows
from tickloom.sources.scratch import materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` holds edges with ``low < high``. It is read more than once and should be materialized.
    """
    num_tasks = math.ceil(links.count() / max_group_rows(links.sparkSession)) or 1
    links = links.select("low", "high").coalesce(num_tasks)
    links = materialize(
        combine_locally(links, _to_star_edges, links.schema.toNullable())
    )
    # Materialize the aggregates before joining them back; only then can Spark split the join.
    while (
        num_tasks > 1
        and (node_stats := materialize(_summarise_neighbours(links)))
        .filter("tangled")
        .count()
    ):
        links = materialize(_small_star(_large_star(links, node_stats)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _to_star_edges(links: pa.Table) -> pa.Table:
    """Rewrite the edges so each node connects directly to the smallest node in its component."""
    nodes = pa.chunked_array(links["low"].chunks + links["high"].chunks).unique().sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in links.columns]
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints][:, roots[endpoints[0]] != roots[endpoints[1]]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"low": nodes.take(roots[non_roots]), "high": nodes.take(non_roots)}
    )


def _summarise_neighbours(links: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour of each node that has a lower one.

    ``tangled`` flags nodes with more than one edge.
    """
    endpoints = links.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    aggregates = F.min("lower").alias("lowest"), (F.count("*") > 1).alias("tangled")
    return endpoints.groupBy("node").agg(*aggregates).filter("lowest IS NOT NULL")


def _large_star(links: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    lowest = node_stats.filter("tangled").selectExpr("node AS low", "lowest")
    rewired = links.join(lowest, "low", "left").selectExpr(
        "coalesce(lowest, low) AS low", "high"
    )
    return rewired.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = links.join(links.groupBy("high").agg(F.min("low").alias("lowest")), "high")
    return joined.selectExpr(
        "lowest AS low", "IF(low = lowest, high, low) AS high"
    ).distinct()
