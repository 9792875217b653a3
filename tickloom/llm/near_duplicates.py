"""Near-duplicate document clustering using MinHash buckets and star graphs of candidate edges.

Documents with identical shingle sets collapse into one node. The smallest node in each bucket is
the centre of a star, so n nodes yield n - 1 candidate edges, each verified on the full sets.

A star misses links between two nodes that are both too dissimilar to its centre. A bucket is
resolved once all its non-centre nodes are in one component. In the few unresolved buckets, every
outlier (a node outside the main component) also becomes a centre. These comparisons run within
tasks on tiles of bounded size, and emit only links that merge two components. The stars therefore
lose no links, and no bucket is ever truncated, expanded into all pairs or confined to one task.

Pages generated from one template can skew a bucket with outliers. Such buckets are first pruned of
nodes with too many unique shingles to be linked, then get new stars centred on the nodes with the
fewest unique shingles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, map_slices, with_computed_columns
from tickloom.llm.minhash import SKETCH_SCHEMA, MinHashConfig, Sketcher
from tickloom.llm.tables import checkpoint, document_key, unique_column_name
from tickloom.operators.components import find_component_roots
from tickloom.sources.store import create_empty_dataframe

TILE_SHINGLES = 1 << 18

_LINKS = "low bigint, high bigint"
# Minimum weight for short texts, which also bounds the number of nodes per tile.
_LEAST_WEIGHT = 1 << 10
# Another star pass costs about as much as replicating a bucket to this many outlier tiles. It runs
# only above that count, and only if the previous pass left at most this fraction of the skew.
_CROWDED_TILES = 8
_WORTHWHILE_SHRINKING = 0.75


def find_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest ``doc_id`` in the connected component, and the row with that id
    is kept. The similarity threshold is inclusive. ``tile_shingles`` bounds memory per task and
    does not affect results.

    All rows are preserved, including duplicates. Null, empty and blank texts have no shingles and
    are never linked. Rows are linked by text only, not by a shared id. Rows with a null id are
    clustered too, but the component id is null only if all its ids are. Other columns are ignored.
    """
    component_id = F.col("keeper.doc_id")
    return _with_representatives(documents, config, tile_shingles).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all its columns.

    Clusters are defined by :func:`find_near_duplicates`. Rows with identical id and text are
    deduplicated even if they contain no words.
    """
    key_col = unique_column_name(documents, "document")
    clustered = _with_representatives(documents, config, tile_shingles)
    representatives = clustered.filter("document = keeper.document").select(
        F.col("document").alias(key_col)
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(representatives.distinct(), key_col, "semi").drop(key_col)


def _with_representatives(
    documents: DataFrame, config: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's id, key and sketch, with its cluster representative as ``keeper``."""
    texts = documents.select("doc_id", document_key().alias("document"), "text")
    sketched = with_computed_columns(
        texts, "text", Sketcher(config).sketch, SKETCH_SCHEMA
    )
    sketches = checkpoint(sketched.drop("text"))

    doc_ref = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "document")
    nodes = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(F.min(doc_ref).alias("first"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes_with_roots = _with_roots(
        nodes, _find_component_roots(nodes, texts, config, tile_shingles)
    )
    representatives = checkpoint(
        nodes_with_roots.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    representatives_by_digest = nodes_with_roots.join(representatives, "root").select(
        "set_digest", "keeper"
    )
    joined = sketches.join(representatives_by_digest, "set_digest", "left")
    return joined.withColumn("keeper", F.coalesce("keeper", doc_ref))


def _find_component_roots(
    nodes: DataFrame, documents: DataFrame, config: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Map each ``node`` connected to a smaller node to the ``root`` of its component."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    star_edges = _build_star_edges(
        members.withColumn("root", F.col("node")), centre_by="node"
    )
    candidates = star_edges.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidates, "node").select("node", "first.document")
    texts = documents.select("document", "text").dropDuplicates(["document"])
    texts = checkpoint(texts.join(candidate_keys, "document").select("node", "text"))

    roots = create_empty_dataframe(nodes.sparkSession, "node bigint, root bigint")
    skew = math.inf
    while True:
        roots = _merge_components(roots, _verify_star_edges(star_edges, texts, config))
        members = _find_unresolved_members(star_edges, roots)
        if members is None:
            return roots
        previous_skew = skew
        skew = _measure_bucket_skew(members, tile_shingles)
        if not 0 < skew <= previous_skew * _WORTHWHILE_SHRINKING:
            return _merge_components(
                roots, _links_of_strays(members, texts, config, tile_shingles)
            )
        star_edges = _build_star_edges(
            _filter_linkable_members(members, texts, config), centre_by="oddness"
        )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Update the node-to-root mapping with new links between the current roots."""
    links = checkpoint(links)
    if links.isEmpty():
        return roots
    root_updates = find_component_roots(links)
    if roots.isEmpty():
        return root_updates
    joined = roots.join(root_updates.toDF("root", "target"), "root", "left")
    return checkpoint(
        joined.selectExpr("node", "coalesce(target, root) AS root").union(root_updates)
    )


def _build_star_edges(members: DataFrame, centre_by: str) -> DataFrame:
    """Pair each non-centre member with its bucket's ``centre`` and that centre's root.

    The centre is the member with the smallest ``centre_by`` value.
    """
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", centre_by).alias("centre"),
        F.min_by("root", centre_by).alias("centre_root"),
        F.count("*").alias("size"),
    )
    centres = checkpoint(buckets.filter("size > 1").drop("size"))
    return checkpoint(members.join(centres, "bucket").filter("node != centre"))


def _verify_star_edges(
    star_edges: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return links between roots for the star edges that pass the exact Jaccard check."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        sets = [config.shingle_sets(batch[name]) for name in ("text", "centre_text")]
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
        )
        total_sizes = np.array([len(a) + len(b) for a, b in zip(*sets)])
        return (
            batch.select(["low", "high"])
            .filter(config.linked(intersection_sizes, total_sizes))
            .columns
        )

    endpoints = "least(root, centre_root) AS low", "greatest(root, centre_root) AS high"
    edges = (
        star_edges.filter("root != centre_root")
        .selectExpr("node", "centre", *endpoints)
        .distinct()
    )
    # Join the centre's text last, when its edges are large enough for a skewed join to be split.
    pairs = edges.join(texts, "node").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    return map_slices(pairs, verify_batch, _LINKS, ("text", "centre_text"))


def _find_unresolved_members(
    star_edges: DataFrame, roots: DataFrame
) -> DataFrame | None:
    """Return members of multi-component buckets with each bucket's ``main`` component, or None."""
    weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT)).alias("weight")
    members = _with_roots(
        star_edges.select("bucket", "node", "n_shingles", weight), roots
    )
    component_weights = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    main_root = F.max(F.struct("weight", "root"))["root"].alias("main")
    buckets = component_weights.groupBy("bucket").agg(
        main_root, F.count("*").alias("parts")
    )
    unresolved_buckets = checkpoint(buckets.filter("parts > 1").drop("parts"))
    return (
        None
        if unresolved_buckets.isEmpty()
        else checkpoint(members.join(unresolved_buckets, "bucket"))
    )


def _measure_bucket_skew(members: DataFrame, tile_shingles: int) -> int:
    """Sum the outlier weight of buckets with more than ``_CROWDED_TILES`` tiles of outliers."""
    outlier_weights = (
        members.filter("root != main")
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"))
    )
    skewed_buckets = outlier_weights.filter(
        F.col("weight") > _CROWDED_TILES * tile_shingles
    )
    return skewed_buckets.agg(F.sum("weight")).first()[0] or 0


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep members that could still be linked within their pool, and add an ``oddness`` sort key.

    A pool is all buckets with the same main component, and ``oddness`` orders its nodes by unique
    shingle count. Pruning uses an upper bound on similarity: a node can only share shingles that
    occur in another node of the pool, and that node is at least as large as the pool's smallest.
    """

    def compute_shingles(batch: pa.Array) -> Columns:
        return [[shingles.view(np.int64) for shingles in config.shingle_sets(batch)]]

    pooled = checkpoint(members.select("main", "node", "n_shingles").distinct())
    sets = with_computed_columns(
        pooled.join(texts, "node"), "text", compute_shingles, "shingles array<bigint>"
    )
    node_shingles = sets.select("main", "node", F.explode("shingles").alias("shingle"))
    sole_node = F.when(F.count("*") == 1, F.min("node")).alias("node")
    unique_shingles = node_shingles.groupBy("main", "shingle").agg(sole_node).dropna()
    unique_counts = unique_shingles.groupBy("main", "node").agg(
        F.count("*").alias("own")
    )
    pooled = checkpoint(
        pooled.join(unique_counts, ["main", "node"], "left").fillna({"own": 0})
    )

    pool_minimums = pooled.groupBy("main").agg(F.min("n_shingles"), F.min("own"))
    with_minimums = pooled.join(
        checkpoint(pool_minimums.toDF("main", "smallest", "fewest_own")), "main"
    )
    max_intersection = F.col("n_shingles") - F.col("own")
    min_total_size = F.col("n_shingles") + F.greatest(
        "smallest", max_intersection + F.col("fewest_own")
    )
    sort_key = (F.shiftleft("own", 32) + F.hash("node")).alias("oddness")
    linkable = with_minimums.filter(
        config.linked(max_intersection, min_total_size)
    ).select("main", "node", sort_key)
    return members.join(checkpoint(linkable), ["main", "node"])


def _links_of_strays(
    members: DataFrame, texts: DataFrame, config: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Find links between roots by using every outlier as a star centre.

    Buckets with the same main component are pooled to avoid shuffling a text once per band.
    Outlier tiles are numbered first, and each is compared with every later tile in its pool.
    """
    is_outlier = F.col("root") != F.col("main")
    pooled = members.drop("bucket").distinct()
    tile_counts = pooled.groupBy("main").agg(
        F.ceil(F.sum(F.when(is_outlier, F.col("weight"))) / tile_shingles).alias(
            "stray_tiles"
        ),
        F.ceil(F.sum(F.when(~is_outlier, F.col("weight"))) / tile_shingles).alias(
            "main_tiles"
        ),
    )
    outlier_tiles = F.col("stray_tiles")
    main_tiles = F.col("main_tiles")
    node_hash = F.xxhash64("node")
    tile_id = F.when(is_outlier, F.pmod(node_hash, outlier_tiles)).otherwise(
        outlier_tiles + F.pmod(node_hash, main_tiles)
    )
    paired_tile_ids = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_tiles + main_tiles).otherwise(outlier_tiles) - 1,
    )
    cells = (
        pooled.join(checkpoint(tile_counts), "main")
        .join(texts, "node")
        .select(
            "main",
            "root",
            "text",
            tile_id.alias("own"),
            F.explode(paired_tile_ids).alias("other"),
        )
        .filter("own != other")
        .groupBy("main", F.least("own", "other"), F.greatest("own", "other"))
    )
    return cells.applyInArrow(lambda cell: _link_nodes_in_cell(cell, config), _LINKS)


def _link_nodes_in_cell(cell: pa.Table, config: MinHashConfig) -> pa.Table:
    """Find links in a cell (a pair of tiles), using each node of the earlier tile as a centre.

    Stops early once the cell is a single component.
    """
    sets = config.shingle_sets(cell["text"].combine_chunks())
    sizes = np.array(list(map(len, sets)))
    starts = sizes.cumsum() - sizes
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    roots = cell["root"].to_numpy()
    labels = roots.copy()
    for centre in np.flatnonzero(cell["own"].to_numpy() < cell["other"].to_numpy()):
        if (labels == labels[centre]).all():
            break
        in_centre = np.zeros(len(vocabulary), bool)
        in_centre[shingle_ids[starts[centre] : starts[centre] + sizes[centre]]] = True
        intersection_sizes = np.add.reduceat(
            in_centre[shingle_ids], starts, dtype=np.int64
        )
        linked_labels = labels[config.linked(intersection_sizes, sizes + sizes[centre])]
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    is_merged = labels != roots
    return pa.table({"low": labels[is_merged], "high": roots[is_merged]})
