"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

Texts whose signatures match in a band share a bucket. The resulting clusters are the same as for
an all-pairs comparison within each bucket, but buckets are never expanded into all their pairs:

1. Collapse exact duplicates into a single node.
2. Prune members of oversized buckets that have too many unshared shingles to reach the similarity
   threshold with any other member. This empties the buckets caused by boilerplate.
3. Compare each member with its bucket's pivot. This links most of a group of near-duplicates.
4. Split buckets that still span multiple components into blocks of bounded size, and compare pairs
   of blocks (tiles). Blocks of the largest component are never compared with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.columns import nulls_last_sort_fields
from appmarts.llm.clusters import UnionFind, with_component_ids, with_components
from appmarts.llm.corpus import read_table, text_digest, exclude_by_digest
from appmarts.llm.shingles import ShingleSets, SimilarityConfig
from appmarts.llm.text_batches import byte_lengths, chunk_slices, text_udf
from appmarts.operators.graphs import connected_components
from appmarts.operators.joins import broadcast_if_small, join_null_safe, filter_by_keys
from appmarts.scratch import materialize_to_table

# Performance tuning only; these three settings do not affect the results.
CROWDED_BUCKET = 32
BLOCK_SHINGLES = 250_000
BLOCK_TEXTS = 500


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own ID. Null, empty and blank texts are never linked. Null IDs sort
    last. Duplicate rows are preserved, and other input columns are ignored.
    """
    digests = docs.select("doc_id", text_digest())
    clustered = join_null_safe(
        digests, _cluster_distinct_texts(docs, similarity), ["digest"]
    )
    min_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    is_kept = min_id.eqNullSafe(F.col("doc_id"))
    return clustered.select(
        "doc_id", "n_shingles", min_id.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one full row per cluster, choosing the smallest ``doc_id``.

    Ties are broken deterministically by row content. Rows with no words are always retained.
    """
    texts = materialize_to_table(
        _cluster_distinct_texts(docs, similarity).filter(F.col("n_shingles") > 0)
    )
    duplicate_clusters = (
        texts.groupBy("component")
        .agg(
            F.sum("copies").alias("rows"),
            F.min(F.struct(*nulls_last_sort_fields("first_id"), "digest")).alias(
                "best"
            ),
        )
        .filter(F.col("rows") > 1)
    )
    canonical_keys = duplicate_clusters.select(
        F.col("best.first_id").alias("doc_id"), "best.digest"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", text_digest())
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    canonical_docs = (
        filter_by_keys(keyed_docs, canonical_keys)
        .groupBy("digest")
        .agg(canonical_row)
        .select("row.*")
    )
    duplicate_texts = join_null_safe(
        texts, duplicate_clusters, ["component"], "left_semi"
    )
    return exclude_by_digest(docs, duplicate_texts).union(canonical_docs)


def document_duplicates(
    spark: SparkSession, input_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return cluster_near_duplicates(
        read_table(spark, input_dir, "documents"), SimilarityConfig(percent)
    )


def _cluster_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its connected component."""
    nodes = materialize_to_table(_compute_sketches(docs, similarity))
    members = materialize_to_table(_bucket_members(nodes))
    texts = materialize_to_table(_member_texts(docs, nodes, members))
    members = materialize_to_table(_filter_link_candidates(members, texts, similarity))

    pivot_components = connected_components(
        _find_pivot_links(members, texts, similarity)
    )
    labeled_members = with_components(
        members.filter(F.col("bucket_size") > 2), pivot_components
    )
    links = _find_tile_links(labeled_members, texts, similarity).union(pivot_components)
    return with_component_ids(nodes.drop("buckets"), links)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, similarity.shingle_words)
        columns = [pa.array(sets.sizes), sets.buckets(similarity.bands)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets"])

    sketch_col = text_udf(sketch_batch, "n_shingles long, buckets array<long>")("text")
    return (
        docs.select("doc_id", text_digest(), sketch_col.alias("sketch"))
        .groupBy("digest", "sketch")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .select("digest", "first_id", "copies", "sketch.*")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, deduplicating buckets with identical membership."""
    memberships = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    candidate_buckets = (
        memberships.groupBy("bucket")
        .agg(
            F.count("*").alias("bucket_size"),
            F.min("n_shingles").alias("smallest"),
            F.min("node").alias("first_node"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .filter(F.col("bucket_size") > 1)
        .groupBy("first_node", "roster", "bucket_size", "smallest")
        .agg(F.min("bucket").alias("bucket"))
        .drop("first_node", "roster")
    )
    return join_null_safe(
        memberships, broadcast_if_small(candidate_buckets), ["bucket"]
    )


def _member_texts(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    member_digests = nodes.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    keyed_docs = docs.select(text_digest(), "text")
    matched_docs = join_null_safe(
        keyed_docs, broadcast_if_small(member_digests), ["digest"]
    )
    return matched_docs.select("node", "text").dropDuplicates(["node"])


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match in their bucket; count unshared shingles in ``n_private``."""

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        sets = ShingleSets(chunk, similarity.shingle_words)
        return pa.ListArray.from_arrays(sets.offsets, sets.hashes.view(np.int64))

    is_oversized = F.col("bucket_size") > CROWDED_BUCKET
    unshared_counts = (
        texts.join(members.filter(is_oversized), "node", "left_semi")
        .select(
            "node",
            F.explode_outer(text_udf(hash_shingles, "array<long>")("text")).alias(
                "shingle"
            ),
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("owners"))
        .filter(F.col("owners") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    n_unshared = F.coalesce(F.when(is_oversized, F.col("n_private")), F.lit(0))
    max_overlap = F.col("n_shingles") - F.col("n_private")
    best_match_size = F.greatest(max_overlap, "smallest")
    return (
        members.join(unshared_counts, "node", "left")
        .withColumn("n_private", n_unshared)
        .filter(similarity.holds(max_overlap, F.col("n_shingles"), best_match_size))
    )


def _find_pivot_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link matching members to their bucket's pivot, the one with the fewest unshared shingles."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(
                byte_lengths(batch["text"]) + byte_lengths(batch["other"])
            ):
                left = ShingleSets(batch["text"][rows], similarity.shingle_words)
                right = ShingleSets(batch["other"][rows], similarity.shingle_words)
                intersections = (
                    np.intersect1d(left[i], right[i], True)
                    for i in range(len(left.sizes))
                )
                overlaps = np.fromiter(map(len, intersections), int)
                is_match = similarity.holds(overlaps, left.sizes, right.sizes)
                yield batch.select(["node", "target"])[rows].filter(is_match)

    pivot = F.min(F.struct("n_private", "node", "n_shingles")).alias("pivot")
    sizes = F.col("n_shingles"), F.col("pivot.n_shingles")
    pairs = (
        join_null_safe(members, members.groupBy("bucket").agg(pivot), ["bucket"])
        .filter(
            (F.col("node") != F.col("pivot.node"))
            & similarity.holds(F.least(*sizes), *sizes)
        )
        .select("node", F.col("pivot.node").alias("target"))
        .distinct()
    )
    pivot_texts = texts.toDF("target", "other")
    text_pairs = join_null_safe(pairs.join(texts, "node"), pivot_texts, ["target"])
    return text_pairs.mapInArrow(verify_pairs, "node long, target long")


def _find_tile_links(
    labeled_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the remaining links between components, emitting at most one per tile member."""

    def link_tile(tile: pa.Table) -> pa.Table:
        sets = ShingleSets(tile["text"].combine_chunks(), similarity.shingle_words)
        block = tile["block"].to_numpy()
        left = np.flatnonzero(block == block.min())
        right = np.flatnonzero(block == block.max())
        overlaps = sets.overlaps(left, right)
        i, j = np.nonzero(
            similarity.holds(overlaps, sets.sizes[left, None], sets.sizes[right])
        )
        components, index = np.unique(tile["component"].to_numpy(), return_inverse=True)
        union_find = UnionFind(len(components))
        union_find.link(index[left[i]], index[right[j]])
        links = pa.table({"node": components, "target": components[union_find.roots]})
        return links.filter(components != components[union_find.roots])

    tiles = _tiles(labeled_members).join(texts, "node").groupBy("bucket", "low", "high")
    return tiles.applyInArrow(link_tile, "node long, target long")


def _tiles(labeled_members: DataFrame) -> DataFrame:
    """Replicate each member of a multi-component bucket to every tile that includes its block."""
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    component_weights = labeled_members.groupBy("bucket", "component").agg(
        F.sum(weight).alias("load")
    )
    fits_one_block = F.sum("load") <= BLOCK_SHINGLES
    layouts = component_weights.groupBy("bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("n_loose"),
        F.when(fits_one_block, 0)
        .otherwise(F.ceil(F.max("load") / BLOCK_SHINGLES))
        .alias("n_main"),
    )

    # Blocks for the smaller components are numbered first. A bucket that fits in one block is not
    # split.
    n_minor = F.col("n_loose")
    n_main = F.col("n_main")
    node_hash = F.xxhash64("node")
    in_main = (F.col("component") == F.col("main")) & (n_main > 0)
    block = F.when(in_main, n_minor + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_minor)
    )
    n_tiles = F.when(in_main, n_minor).otherwise(n_minor + n_main)
    tile_members = join_null_safe(
        labeled_members, layouts.filter(n_minor > 0), ["bucket"]
    ).select(
        "bucket",
        "node",
        "component",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("met"),
    )
    tile_keys = {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    return tile_members.withColumns(tile_keys)
