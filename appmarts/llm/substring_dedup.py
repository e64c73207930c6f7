"""Remove substrings that also occur in an earlier document, using a tiered suffix array index.

A sampled suffix array is built for each batch of documents and sharded by suffix key. Each shard
ingests its slice of every batch, scans it against the existing levels for long matches and merges
levels of equal size; see ``suffix_arrays``. Matching compares bytes rather than hashes, so the
result is exact. The shard count scales with the corpus while the shard size stays constant.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.arrays import places, run_start_mask
from appmarts.llm.corpus import read_table, text_or_empty
from appmarts.llm.suffix_arrays import (
    SPAN,
    TieredSuffixIndex,
    EntryLayout,
    spans_of,
    string_hashes,
)
from appmarts.llm.text_batches import byte_lengths, chunk_slices, concat_utf8
from appmarts.operators.joins import join_null_safe
from appmarts.scratch import materialize_to_table

# Performance tuning only; these settings do not affect the results.
PIECE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
ARRAY_ENTRIES = 1 << 17
SHARD_BYTES = 6 << 20
LEVEL_ENTRIES = 1 << 15
# A key is hot if it occurs in at least HOT_SURROUNDINGS distinct contexts in a document sample.
HOT_SAMPLE = 0.002
HOT_SURROUNDINGS = 16
MAX_HOT_KEYS = 1 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, passes: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte of UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs in the original text of a document with a smaller ``doc_id``. Spans are maximal,
    zero-based and end-exclusive, and may split a multibyte character. Substrings repeated only
    within a document are retained.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other,
    and rows with a null ID are excluded from matching. Duplicate rows are preserved, and other
    input columns are ignored. Keys are processed in ``passes`` passes, each of which rereads the
    texts but needs only its fraction of the scratch disk space.
    """
    layout = EntryLayout(min_bytes)
    # The version distinguishes different texts that share a doc_id.
    versioned_docs = docs.select(
        "doc_id", F.hash("text").alias("version"), text_or_empty().alias("text")
    )
    chunks = _split_overlapping_chunks(
        versioned_docs.dropna(subset="doc_id"), min_bytes
    )
    total_bytes = chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(total_bytes / passes / SHARD_BYTES), parallelism)
    hot_keys = _find_hot_keys(chunks, layout)

    spans_per_pass = []
    for pass_index in range(passes):
        slices = _shard_suffix_arrays(
            chunks, layout, hot_keys, (pass_index, passes), n_shards
        )
        with _eager_shuffle_cleanup(docs.sparkSession):
            spans_per_pass.append(
                materialize_to_table(_find_duplicate_spans(slices, layout, n_shards))
            )

    spans = reduce(DataFrame.union, spans_per_pass)
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    doc_spans = spans.groupBy("doc_id", "version").agg(
        F.collect_set(packed_span).alias("spans")
    )
    text_bytes = F.col("text").cast("binary")
    deduplicated = _remove_spans(
        F.when(F.col("spans").isNotNull(), text_bytes), F.col("spans")
    )
    return join_null_safe(
        versioned_docs, doc_spans, ["doc_id", "version"], "left"
    ).select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        F.coalesce(deduplicated["removed"], F.array()).alias("removed"),
        F.coalesce(deduplicated["kept"], text_bytes).alias("kept"),
    )


def repeated_passages(
    spark: SparkSession, input_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Return per-document substring deduplication stats and a digest of the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, input_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _split_overlapping_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into byte chunks with just enough overlap for each window to fit in one chunk."""
    text_bytes = F.col("text").cast("binary")
    last_window_start = F.greatest(F.length(text_bytes) - length, F.lit(0))
    offsets = F.sequence(F.lit(0), last_window_start, F.lit(PIECE_BYTES))
    exploded = docs.withColumn("offset", F.explode(offsets))
    chunk = F.substring(text_bytes, F.col("offset") + 1, PIECE_BYTES + length - 1)
    return exploded.select(
        F.col("doc_id").cast("long"), "version", "offset", chunk.alias("text")
    )


class _Batch:
    """Text chunks in one byte buffer, with their window ranges (``stretches``) and key hashes."""

    def __init__(self, rows: pa.RecordBatch, layout: EntryLayout):
        buffer, self.offsets = concat_utf8(rows["text"])
        self.rows = rows
        self.layout = layout
        self.data = np.frombuffer(buffer, np.uint8)
        self.stretches = layout.stretches(self.data, self.offsets)
        self.keys = string_hashes(self.data, self.stretches[3], layout.key_length)

    @classmethod
    def split(
        cls, batches: Iterable[pa.RecordBatch], layout: EntryLayout
    ) -> Iterator["_Batch"]:
        for batch in batches:
            for rows in chunk_slices(byte_lengths(batch["text"]), BATCH_BYTES):
                yield cls(batch[rows], layout)

    def entries(self, window_ranges: np.ndarray) -> np.ndarray:
        doc_ids, versions = (
            self.rows[name].to_numpy() for name in ("doc_id", "version")
        )
        doc_starts = self.offsets[:-1] - self.rows["offset"].to_numpy()
        return self.layout.entries(
            self.data, doc_starts, window_ranges, doc_ids, versions
        )

    def single_windows(self, window_ranges: np.ndarray) -> np.ndarray:
        """Expand the window ranges into one entry per window."""
        range_indices, offset = places(window_ranges[2] - window_ranges[1] + 1)
        text_index, start, _, anchor = window_ranges[:, range_indices]
        return self.entries(
            np.stack([text_index, start + offset, start + offset, anchor])
        )


def _find_hot_keys(chunks: DataFrame, layout: EntryLayout) -> np.ndarray:
    """Return hashes of keys that could skew a shard, such as those at the end of boilerplate."""

    def hash_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _Batch.split(batches, layout):
            content_hashes = _hash_prefixes(
                batch.entries(batch.stretches), layout.content_length
            )
            yield pa.record_batch(
                [batch.keys.view("i8"), content_hashes.view("i8")], ["key", "content"]
            )

    sample = chunks.sample(HOT_SAMPLE, seed=0).mapInArrow(
        hash_contexts, "key long, content long"
    )
    key_counts = (
        sample.distinct()
        .groupBy("key")
        .count()
        .filter(F.col("count") >= HOT_SURROUNDINGS)
    )
    top_keys = key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).toArrow()
    return np.sort(top_keys["key"].to_numpy().view(np.uint64))


def _shard_suffix_arrays(
    chunks: DataFrame,
    layout: EntryLayout,
    hot_keys: np.ndarray,
    share: tuple[int, int],
    n_shards: int,
) -> DataFrame:
    """Build each batch's suffix array and emit it as one compressed row per shard.

    Entries with a hot key are split into single windows and partitioned by their full content.
    Duplicates within a batch are sent as spans only, but still to the same shard. This makes each
    shard's result independent of batch boundaries, which may change when a task is retried.
    """
    pass_index, passes = share

    def shard_entries(
        entries: np.ndarray, prefix_length: int, first_id: int
    ) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        suffix_array, duplicates = layout.suffix_array(entries)
        for records, payload in (suffix_array, suffix_array), (
            duplicates,
            spans_of(duplicates),
        ):
            if len(records):
                shard_ids = (
                    (_hash_prefixes(records, prefix_length) >> 32) % n_shards
                ).astype(np.int32)
                order = np.argsort(shard_ids, kind="stable")
                shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
                partitions = np.split(payload.take(order), shard_starts[1:])
                yield pa.record_batch(
                    {
                        "shard": shard_ids[order[shard_starts]],
                        "first_id": np.full(len(shard_starts), first_id),
                        "is_array": np.full(len(shard_starts), records is suffix_array),
                        "packed": [
                            compress(partition.tobytes()) for partition in partitions
                        ],
                    }
                )

    def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _Batch.split(batches, layout):
            first_id = batch.rows["doc_id"].to_numpy().min()
            key_indices = np.flatnonzero(batch.keys % passes == pass_index)
            is_hot = np.isin(batch.keys[key_indices], hot_keys)
            regular = batch.stretches[:, key_indices[~is_hot]]
            hot = batch.stretches[:, key_indices[is_hot]]
            for selection in chunk_slices(np.ones_like(regular[0]), ARRAY_ENTRIES):
                yield from shard_entries(
                    batch.entries(regular[:, selection]), layout.key_length, first_id
                )
            for selection in chunk_slices(hot[2] - hot[1] + 1, ARRAY_ENTRIES):
                windows = batch.single_windows(hot[:, selection])
                yield from shard_entries(windows, layout.content_length, first_id)

    return chunks.mapInArrow(
        build_slices, "shard int, first_id long, is_array boolean, packed binary"
    )


def _find_duplicate_spans(
    slices: DataFrame, layout: EntryLayout, n_shards: int
) -> DataFrame:
    """Find duplicate spans using a tiered suffix index per shard. The spans may overlap."""

    def scan_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        index = TieredSuffixIndex(layout)
        pending = []
        n_pending = 0
        for batch in batches:
            arrays = batch["packed"].filter(batch["is_array"])
            spans = batch["packed"].filter(pc.invert(batch["is_array"]))
            yield np.frombuffer(b"".join(map(decompress, spans.to_pylist())), SPAN)
            for n_read, compressed in enumerate(arrays, 1):
                pending.append(
                    np.frombuffer(decompress(compressed.as_py()), layout.entry)
                )
                n_pending += len(pending[-1])
                if n_pending >= LEVEL_ENTRIES or n_read == len(arrays):
                    suffix_array, duplicates = layout.suffix_array(*pending)
                    yield np.concatenate(
                        list(map(spans_of, [duplicates, *index.add(suffix_array)]))
                    )
                    pending, n_pending = [], 0
        yield from map(spans_of, index.finish())

    def emit_span_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in scan_shard(batches):
            yield pa.record_batch({name: spans[name].copy() for name in SPAN.names})

    # Sort by document ID so most duplicates are detected on insert and never enter an index level.
    shards = slices.repartitionById(n_shards, "shard").sortWithinPartitions("first_id")
    return shards.mapInArrow(
        emit_span_batches, "doc_id long, version int, start int, end int"
    )


def _hash_prefixes(entries: np.ndarray, length: int) -> np.ndarray:
    return string_hashes(
        entries.view(np.uint8), np.arange(len(entries)) * entries.itemsize, length
    )


def _remove_spans(text_bytes: Column, packed_spans: Column) -> Column:
    """Return a struct of the merged ``removed`` spans and ``kept`` bytes, or null for null text."""

    def remove_from_text(text: bytes, packed: np.ndarray) -> dict:
        starts, ends = np.divmod(np.sort(packed), 1 << 32)
        ends = np.maximum.accumulate(ends)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        merged = list(
            zip(
                starts[[0, *(gaps + 1)]].tolist(),
                ends[[*gaps, -1]].tolist(),
                strict=True,
            )
        )
        span_pairs = pairwise([(0, 0), *merged, (len(text), len(text))])
        return {
            "removed": merged,
            "kept": b"".join(text[a[1] : b[0]] for a, b in span_pairs),
        }

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                remove_from_text(text.as_py(), packed.values.to_numpy())
                if text.is_valid
                else None
            )
            for text, packed in zip(texts, spans, strict=True)
        ]
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return pa.array(
            results, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
        )

    schema = "removed array<struct<start: int, end: int>>, kept binary"
    return F.arrow_udf(remove_from_batch, schema)(text_bytes, packed_spans)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
