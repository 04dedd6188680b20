"""Graph algorithms as iterative joins. Each iteration is checkpointed to shared storage, with no iteration limit."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, expr, lit, pmod

from haulhouse.operators.joins import lookup_join
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import SMALL_PAGE_OPTIONS, observe_row_count

# Compact the BFS levels into one table at this interval so that query plans don't grow with search depth.
_LEVELS_PER_TABLE = 8
_NUM_SALT_BUCKETS = 1024


def build_token_edges(tokens_df: DataFrame) -> DataFrame:
    """Build edges that connect all ``node`` values that share a ``token``.

    Each node is linked only to the token's minimum node, so n nodes produce n edges instead of n^2.
    """
    min_nodes_df = tokens_df.groupBy("token").agg(F.min("node").alias("other"))
    return lookup_join(tokens_df, min_nodes_df, "token", "inner").select(
        "node", "other"
    )


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each node's ``root``, the minimum node in its connected component.

    Edges between ``node`` and ``other`` are undirected, and roots themselves are omitted from the result.
    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), which roughly halves path lengths in each iteration and never collects
    a node's neighbours in one place.
    """
    oriented_df = edges_df.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    links_df = scratch.keep(oriented_df.distinct())
    while not _is_star_forest(links_df):
        links_df = scratch.keep(_small_star(_large_star(links_df)))
    return links_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges_df, min_neighbours_df, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum of those neighbours."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_df = lookup_join(edges_df, min_neighbours_df, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return relinked_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node either is a root or has exactly one edge, which points to its root."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node, true AS leaves), struct(root AS node, false AS leaves)))"
    )
    convergence_df = endpoints_df.groupBy("node").agg(
        expr("some(leaves) AND count(1) > 1 AS unsettled")
    )
    return convergence_df.where("unsettled").isEmpty()


def find_shortest_paths(
    edges_df: DataFrame, start_nodes_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Run a breadth-first search over directed edges with ``origin``, ``destination`` and ``length``.

    Returns each ``node`` reachable from ``start_nodes_df``, with the minimum ``hops`` and the minimum
    total ``length`` among paths with that many hops. The length data type must be wide enough to
    hold the totals.

    Edges are stored sorted by a hash bucket of their origin (``lane``), so each iteration reads only
    the buckets that contain frontier nodes. Edges into visited nodes are pruned every few iterations.
    """

    def checkpoint_by_bucket(df: DataFrame) -> DataFrame:
        return scratch.keep(
            df.repartitionByRange("lane").sortWithinPartitions("lane"),
            **SMALL_PAGE_OPTIONS,
        )

    bucket = pmod(F.hash("node"), lit(_NUM_SALT_BUCKETS))
    length_type = edges_df.schema["length"].dataType
    level_df = start_nodes_df.select(
        "node", lit(0).alias("hops"), lit(0).cast(length_type).alias("length")
    )
    outgoing_df = checkpoint_by_bucket(
        edges_df.selectExpr(
            "origin AS node", "destination", "length AS step"
        ).withColumn("lane", bucket)
    )
    visited_df = level_df.limit(0)
    for hops in count(1):
        level_df, observation = observe_row_count(
            level_df,
            concat_ws(",", collect_set(bucket).cast("array<string>")).alias("lanes"),
        )
        frontier_df = scratch.keep(level_df)
        if not observation.get["rows"]:
            break
        visited_df = visited_df.union(frontier_df)
        if hops % _LEVELS_PER_TABLE == 0:
            visited_df = scratch.keep(visited_df)
            outgoing_df = checkpoint_by_bucket(
                lookup_join(
                    outgoing_df,
                    visited_df.selectExpr("node AS destination"),
                    "destination",
                    "left_anti",
                )
            )
        frontier_edges_df = outgoing_df.where(
            f"lane IN ({observation.get['lanes']})"
        ).join(frontier_df, "node")
        candidates_df = frontier_edges_df.selectExpr(
            "destination AS node", f"{hops} AS hops", "length + step AS length"
        )
        # Visited nodes have fewer hops, so the same aggregation also serves to exclude them.
        grouped_by_node = candidates_df.union(visited_df).groupBy("node")
        level_df = grouped_by_node.agg(
            F.min("hops").alias("hops"),
            F.min("length").cast(length_type).alias("length"),
        )
        level_df = level_df.where(f"hops = {hops}")
    return visited_df
