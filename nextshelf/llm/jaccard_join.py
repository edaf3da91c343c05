"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated into one *node*. Nodes are shuffled by band hash, and only those
   that share a bucket become candidates and get full n-gram sets. Templated pages skew buckets
   without meeting the threshold; an exact prefix filter on their rarest n-grams separates them.
2. Each node is assigned to the candidate group (``family``) of the minimum node in any of its
   buckets, so near-duplicates mostly share a group. Large groups are split into blocks.
3. A *tile* is a pair of blocks. Each node is replicated to the tiles that pair its block with each
   block of the groups it shares a bucket with. Any pair of nodes is counted in at most one tile,
   however many bands match. A tile compares the full sets and returns one row per node, not per pair.
4. In a large group, the nodes within half the maximum distance of its majority n-grams form a
   *core*. Jaccard distance satisfies the triangle inequality, so all core nodes are linked to each
   other, and large sets of near-duplicates are counted in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.arrow import numbers, offsets, parent_indices, unnest
from nextshelf.functions.columns import collect_sorted, alias_columns
from nextshelf.llm.batches import run_boundaries, rebatch_by_key
from nextshelf.llm.components import connected_components
from nextshelf.llm.expressions import let, or_empty, unique_column_name
from nextshelf.llm.minhash import BandingConfig, band_hashes, ngram_set
from nextshelf.llm.scratch import ScratchDirectory, materialize

_BLOCK_NGRAMS = 2**19
_MATRIX_CELLS = 2**22
_TILE_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``."""

    n: int = 5
    threshold: float = 0.8
    # Probability of finding a pair exactly at the threshold; recall is higher for more similar pairs.
    recall: float = 0.9999
    # Nodes per block, and the size above which a candidate group is searched for a core.
    block_nodes: int = 256

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` for every row.

    ``n_links`` counts the other documents that meet the threshold, including exact duplicates.
    ``class_id`` is the minimum ``doc_id`` in the connected component. Words are not normalized. A text
    with fewer than ``n`` words is linked only to texts with the same words; null, empty and blank texts
    are linked to each other. Rows that share a ``doc_id`` count as one document, represented by the
    text with the greatest digest. A row with a null ``doc_id`` has a null ``class_id`` and no links.
    Other columns are ignored, and empty input yields no rows.
    """
    clusters = docs.select("doc_id").join(
        _cluster_linked_documents(docs, config), "doc_id", "left"
    )
    return clusters.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row (minimum ``doc_id``) per ``cluster_near_duplicates`` cluster, plus all rows with a null id."""
    duplicate_ids = (
        _cluster_linked_documents(docs, config)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(_digest().desc())
    deduped_df = docs.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduped_df = (
        deduped_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduped_df)


def _digest() -> Column:
    return F.unhex(F.md5(or_empty("text")))


def _cluster_linked_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for documents with at least one link."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "text", _digest().alias("digest")
    )
    bands = band_hashes(
        "text", config.n, BandingConfig.for_recall(config.threshold, config.recall)
    )
    with ScratchDirectory(docs.sparkSession, "jaccard") as scratch:
        signatures = texts.select(
            "doc_id", F.struct("digest", bands.alias("bands")).alias("version")
        )
        signatures = scratch.store(
            signatures.groupBy("doc_id")
            .agg(F.max("version").alias("v"))
            .select("doc_id", "v.*")
        )
        nodes = scratch.store(
            signatures.groupBy("digest", "bands").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        candidates = _find_candidates(nodes, texts, config, scratch)
        links = scratch.store(_compute_similarity_edges(candidates, config, scratch))
        roots = connected_components(links.select("node", "root"), scratch)

        clusters = nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        clusters = clusters.join(roots, "node", "left").select(
            "digest",
            F.coalesce("root", "node").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        linked_docs = signatures.join(
            scratch.store(clusters.filter("n_links > 0")), "digest"
        )
        return materialize(
            linked_docs.select("doc_id", "class_id", "n_links"), "classes"
        )


def _find_candidates(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return nodes that share a bucket, with their shared ``buckets``, group key (``home``) and ``ngrams``."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    collisions = members.join(scratch.store(buckets.filter("members > 1")), "bucket")
    node_buckets = _group_buckets_by_node(collisions).join(nodes.drop("bands"), "node")
    join_keys = ["node", "digest"]
    candidates = (
        texts.withColumnRenamed("doc_id", "node")
        .join(node_buckets, join_keys)
        .dropDuplicates(join_keys)
    )
    candidates = scratch.store(
        candidates.select(
            "node", "copies", "seats", ngram_set("text", config.n).alias("ngrams")
        )
    )
    skewed_df = candidates.filter(F.array_max("seats.members") > config.block_nodes)
    if not skewed_df.isEmpty():
        refined_df = candidates.join(
            scratch.store(_refine_skewed_buckets(skewed_df, config, scratch)),
            "node",
            "left",
        )
        refined_df = refined_df.withColumn(
            "seats", F.coalesce("refined", "seats")
        ).drop("refined")
        previous_df = candidates
        candidates = scratch.store(refined_df)
        scratch.discard(previous_df)
    bucket_columns = alias_columns(
        home=F.array_min("seats.leader"), buckets=F.col("seats.bucket")
    )
    return candidates.filter(F.size("seats") > 0).select(
        "node", "copies", *bucket_columns, "ngrams"
    )


def _group_buckets_by_node(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("node").agg(
        F.collect_set(F.struct("bucket", "leader", "members")).alias("seats")
    )


def _refine_skewed_buckets(
    skewed_df: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Prefix-filter the nodes in oversized buckets, returning ``refined`` buckets that preserve all their links.

    Two similar sets share one of their first few n-grams under any global ordering (Chaudhuri, Ganti
    and Kaushik 2006). N-grams are sorted rarest first, and the nodes sharing a prefix n-gram form a
    bucket. A node keeps its oversized buckets only if one of its prefix buckets is also oversized.
    """
    ngrams = skewed_df.select(
        "node",
        F.array_size("ngrams").cast("long").alias("size"),
        F.explode("ngrams").alias("ngram"),
    )
    shared_ngrams = scratch.store(ngrams.groupBy("ngram").count().filter("count > 1"))
    rarest_first = collect_sorted("count", "ngram").alias("shared")
    sorted_df = (
        ngrams.join(shared_ngrams, "ngram").groupBy("node", "size").agg(rarest_first)
    )
    num, denom = config.exact_threshold.as_integer_ratio()
    # N-grams unique to a node sort first and count towards its prefix length.
    prefix_len = F.expr(
        f"int(greatest(0, size(shared) + 1 - (size * {num} + {denom - 1}) div {denom}))"
    )
    prefixes = scratch.store(
        sorted_df.select(
            "node", F.explode(F.slice("shared.ngram", 1, prefix_len)).alias("ngram")
        )
    )

    # N-grams with the same set of nodes map to the same bucket.
    bucket_aggs = alias_columns(
        bucket=F.bit_xor(F.xxhash64("node")), leader=F.min("node"), members=F.count("*")
    )
    prefix_buckets = scratch.store(
        prefixes.groupBy("ngram").agg(*bucket_aggs).filter("members > 1")
    )
    by_prefix = _group_buckets_by_node(
        prefixes.join(prefix_buckets, "ngram")
    ).withColumnRenamed("seats", "by_prefix")

    def drop_skewed(buckets: Column) -> Column:
        return F.filter(buckets, lambda bucket: bucket["members"] <= config.block_nodes)

    buckets = F.col("seats")
    still_skewed = F.array_max("by_prefix.members") > config.block_nodes
    refined = F.concat(
        F.when(still_skewed, buckets).otherwise(drop_skewed(buckets)),
        drop_skewed(F.coalesce("by_prefix", F.array())),
    )
    return (
        skewed_df.select("node", "seats")
        .join(by_prefix, "node", "left")
        .select("node", refined.alias("refined"))
    )


def _assign_candidate_groups(
    candidates: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return each candidate's group (``family``: its ``home`` and a core flag) and n-gram count (``size``)."""
    group_sizes = candidates.groupBy("home").agg(F.count("*").alias("members"))
    large_groups = scratch.store(
        group_sizes.filter(F.col("members") > config.block_nodes)
    )
    group_ngrams = candidates.join(large_groups, "home").select(
        "home", "members", F.explode("ngrams").alias("ngram")
    )
    # The number of majority n-grams is at most twice the average n-gram count per member.
    majority_ngrams = (
        group_ngrams.groupBy("home", "members", "ngram")
        .count()
        .filter("2 * count > members")
    )
    centroids = scratch.store(
        majority_ngrams.groupBy("home").agg(F.collect_list("ngram").alias("centre"))
    )

    core_threshold = (1 + config.exact_threshold) / 2
    total_size = F.array_size("ngrams").cast("long") + F.array_size("centre")
    is_core = let(
        F.array_size(F.array_intersect("ngrams", "centre")).cast("long"),
        lambda overlap: overlap * core_threshold.denominator
        >= (total_size - overlap) * core_threshold.numerator,
    )
    group_key = F.struct("home", F.coalesce(is_core, F.lit(False)).alias("core")).alias(
        "family"
    )
    return candidates.join(centroids, "home", "left").select(
        "node", "copies", "buckets", group_key, F.array_size("ngrams").alias("size")
    )


def _compute_similarity_edges(
    candidates: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count and a ``root`` in its cluster, together covering all links."""
    assigned_df = scratch.store(_assign_candidate_groups(candidates, config, scratch))
    n_blocks = F.greatest(
        F.ceil(F.count("*") / config.block_nodes), F.ceil(F.sum("size") / _BLOCK_NGRAMS)
    )
    groups = assigned_df.groupBy("family").agg(
        F.least(n_blocks, F.count("*")).alias("blocks"),
        F.sum("copies").alias("documents"),
        F.min("node").alias("root"),
    )
    groups = scratch.store(groups)
    assigned_df = assigned_df.join(groups, "family")
    core_edges = assigned_df.filter("family.core").select(
        "node", F.expr("documents - copies").alias("links"), "root"
    )

    members = assigned_df.select(
        "node", "family", "blocks", F.explode("buckets").alias("bucket")
    )
    bucket_groups = scratch.store(
        members.drop("node").distinct().toDF("other", "other_blocks", "bucket")
    )
    pairs = (
        members.join(bucket_groups, "bucket")
        .filter("not (family.core and family = other)")
        .drop("bucket")
        .distinct()
    )
    pairs = pairs.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    )
    own_block = F.concat_ws(
        ":", "family.home", "family.core", F.pmod(F.xxhash64("node"), "blocks")
    )
    other_block = F.concat_ws(":", "other.home", "other.core", "other_block")
    tile_assignments = pairs.select(
        "node",
        F.concat_ws(
            " ", F.least(own_block, other_block), F.greatest(own_block, other_block)
        ).alias("tile"),
        F.when(own_block < other_block, -1)
        .when(own_block > other_block, 1)
        .otherwise(0)
        .alias("side"),
    )
    tiles = tile_assignments.join(candidates.select("node", "copies", "ngrams"), "node")
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    tile_edges = tiles.mapInArrow(
        partial(_compare_tiles, config.exact_threshold),
        "node long, links long, root long",
    )
    return tile_edges.unionByName(core_edges)


def _compare_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", _TILE_BATCH_BYTES):
        nodes, sides, copies = (
            numbers(tiles[name]).astype(np.int64) for name in ("node", "side", "copies")
        )
        sizes, ngrams = unnest(tiles["ngrams"])
        row_offsets = offsets(sizes)
        links = np.zeros_like(nodes)
        roots = nodes.copy()
        for start, stop in pairwise(run_boundaries(tiles["tile"]).tolist()):
            rows = slice(start, stop)
            overlaps = _intersection_sizes(
                sizes[rows], numbers(ngrams[row_offsets[start] : row_offsets[stop]])
            )
            union_sizes = np.add.outer(sizes[rows], sizes[rows]) - overlaps
            adjacency = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            # Avoid double counting: pairs on the same side of a tile are counted in their own block's tile.
            count_mask = adjacency & (np.multiply.outer(sides[rows], sides[rows]) <= 0)
            np.fill_diagonal(count_mask, False)
            links[rows], roots[rows] = (
                count_mask @ copies[rows],
                nodes[rows][_label_components(adjacency)],
            )
        yield pa.record_batch({"node": nodes, "links": links, "root": roots}).filter(
            (links > 0) | (roots != nodes)
        )


def _intersection_sizes(sizes: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Count the n-grams shared by each pair of distinct sets, multiplying their incidence matrix in column chunks."""
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    set_indices = parent_indices(sizes)[order]
    equals_previous = np.concatenate(([False], ngrams[1:] == ngrams[:-1], [False]))
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = _MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, chunk_width):
        entries = slice(*np.searchsorted(columns, (start, start + chunk_width)))
        chunk = np.zeros((len(sizes), min(chunk_width, n_columns - start)), np.float32)
        chunk[set_indices[entries], columns[entries] - start] = 1
        overlaps += (chunk @ chunk.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the minimum row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
