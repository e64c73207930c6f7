"""Detect benchmark passages in training documents by winnowing, using only built-in functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum of every ``w`` consecutive
k-gram hashes as a fingerprint. Two texts that share ``w + k - 1`` consecutive words select the same
k-gram from that passage, so a join on fingerprints finds every such passage. Each candidate match
is then extended word by word in both directions, so the result is exact despite hash collisions.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.corpus import (
    read_table,
    text_digest,
    text_or_empty,
    exclude_by_digest,
)
from appmarts.llm.expressions import joined_sha256
from appmarts.operators.joins import join_null_safe
from appmarts.scratch import materialize_to_table

WINDOW_WORDS = 13
MIN_PERCENT_HIT = 5

WORD = r"[a-z0-9A-Z\P{ASCII}]+"

# Maximum number of 64-bit rows in the benchmark fingerprint bitmap; small enough to broadcast.
BITMAP_ROWS = 1 << 20

_POSITION_MASK = 0xFF


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT_HIT,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. A
    document word matches if it is part of an occurrence of a window. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (matched word count), ``passages`` (runs of matched words, zero-based,
    end exclusive), ``item_ids`` (distinct, sorted as strings) and ``contaminated`` (at least one
    word and at least ``min_percent`` percent of all words match).

    Null and empty texts have no words in either input. Items with a null ID still match but are
    omitted from ``item_ids``. Duplicate documents are preserved, and other columns are ignored.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    word_counts = docs.select("doc_id", text_digest(), n_words.alias("n_words"))
    overlaps = _compute_overlaps(docs, benchmark, window_size, min_percent)
    return join_null_safe(word_counts, overlaps, ["digest"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("passages", F.array()).alias("passages"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT_HIT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    overlaps = _compute_overlaps(docs, benchmark, window_size, min_percent)
    return exclude_by_digest(docs, overlaps.filter("contaminated"))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the matched words and benchmark items for each document."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        joined_sha256(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def winnow(tokenized: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """Return one row per k-gram selected from ``words``, with its ``start`` and ``fingerprint``.

    For each guarantee threshold, any run of that many words contains a selected k-gram, and the
    selection depends only on those words. Each word is exploded into a row that reads the
    neighboring hashes. These rows exist only inside generated code, which is several times faster
    than higher-order functions as long as it stays under the JVM's 8,000-byte JIT method limit.
    """
    input_columns = tokenized.columns
    position = F.col("position")
    hashed = tokenized.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    # Each window starts at position + 1, so the row can also read the previous window.
    rows = hashed.withColumn(
        "position", F.explode(F.sequence(F.lit(-1), F.size("hashes") - 1))
    )
    rows = rows.withColumns(
        {
            f"hash_{offset}": F.coalesce(F.get("hashes", position + offset), F.lit(0))
            for offset in range(max(guarantees) + 1)
        }
    )

    new_minima = []
    for guarantee in guarantees:
        k, min_hash = max(guarantee // 2, 1), F.col(f"least_{guarantee}")
        evicted_hash, *window_hashes = (
            _kgram_hash_with_position(offset, k) for offset in range(guarantee - k + 2)
        )
        rows = rows.withColumn(
            f"least_{guarantee}", F.least(*window_hashes, F.lit(2**63 - 1))
        )
        min_is_last = min_hash.bitwiseAND(_POSITION_MASK) == len(window_hashes)
        is_new = (position < 0) | (evicted_hash < min_hash) | min_is_last
        new_minima.append(
            F.when(is_new & (position + guarantee < F.size("hashes")), min_hash)
        )

    # Exploding also prevents Spark from inlining the expressions into the filter below.
    minima = rows.select(
        *input_columns,
        position,
        F.posexplode(F.array(*new_minima)).alias("index", "least"),
    )
    return minima.filter(F.col("least").isNotNull()).select(
        *input_columns,
        F.lit(list(guarantees))[F.col("index")].alias("guarantee"),
        (position + F.col("least").bitwiseAND(_POSITION_MASK).cast("int")).alias(
            "start"
        ),
        F.shiftright("least", _POSITION_MASK.bit_length()).alias("fingerprint"),
    )


def _kgram_hash_with_position(offset: int, k: int) -> Column:
    """Hash a k-gram, storing its offset in the low bits so ties resolve to the leftmost."""
    shifted = [F.shiftrightunsigned(f"hash_{offset + i}", i) for i in range(k)]
    kgram_hash = reduce(lambda acc, x: acc.bitwiseXOR(x), shifted)
    return kgram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(offset)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_percent: int
) -> DataFrame:
    """Return one row per distinct matching text. Duplicates are merged before the last shuffle."""
    spans = _find_shared_spans(docs, benchmark, window_size)
    spans_by_text = spans.groupBy("digest", "n_words").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    covered = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["first"], span["last"]))
    )
    hit_positions = F.col("hit")
    n_hit = F.size(hit_positions).cast("long")
    starts = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    passages = F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return spans_by_text.withColumn(
        "hit", F.sort_array(F.array_distinct(covered))
    ).select(
        "digest",
        n_hit.alias("n_hit"),
        passages.alias("passages"),
        "item_ids",
        (100 * n_hit >= min_percent * F.col("n_words")).alias("contaminated"),
    )


def _find_shared_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return word spans (``first`` to ``last``, inclusive) that cover all matched windows."""
    item_fingerprints = materialize_to_table(_fingerprint_items(benchmark, window_size))
    guarantees = {
        row.guarantee
        for row in item_fingerprints.select("guarantee").distinct().collect()
    }

    tokenized = docs.select(text_digest(), _words().alias("words"))
    doc_fingerprints = _prefilter_fingerprints(
        winnow(tokenized, sorted(guarantees) or [window_size]), item_fingerprints
    ).select(
        "digest",
        F.size("words").cast("long").alias("n_words"),
        "start",
        "fingerprint",
        _context(window_size).alias("context"),
    )

    n_before = _count_matching_words("before")
    n_after = _count_matching_words("after")
    return (
        join_null_safe(doc_fingerprints, item_fingerprints, ["fingerprint"])
        .withColumns(
            {"first": F.col("start") - n_before, "last": F.col("start") + n_after - 1}
        )
        .filter(F.col("last") - F.col("first") + 1 >= F.col("window_words"))
    )


def _fingerprint_items(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Fingerprint the items. Those shorter than a window use one of a few lower guarantees."""
    if not 1 <= window_size <= _POSITION_MASK:
        raise ValueError(f"a window must have from 1 to {_POSITION_MASK} words")
    words = F.col("words")
    guarantees = [
        window_size,
        *(1 << power for power in reversed(range((window_size - 1).bit_length()))),
    ]
    guarantee = F.coalesce(*[F.when(F.size(words) >= n, n) for n in guarantees])
    fingerprints = winnow(
        benchmark.select("item_id", _words().alias("words")), guarantees
    )
    return (
        fingerprints.filter(F.col("guarantee") == guarantee)
        .select(
            F.col("item_id").cast("string"),
            "guarantee",
            F.least(F.size(words), F.lit(window_size)).alias("window_words"),
            "fingerprint",
            _context(window_size).alias("item_context"),
        )
        .distinct()
    )


def _prefilter_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Use a broadcast bitmap to drop most non-matching fingerprints before any shuffle."""
    row = F.pmod(F.shiftright("fingerprint", 6), F.lit(BITMAP_ROWS))
    bit = F.expr("shiftleft(1L, cast(fingerprint & 63 AS int))")
    bitmap = item_fingerprints.groupBy(row.alias("row")).agg(
        F.bit_or(bit).alias("bits")
    )
    is_set = (row == F.col("row")) & (bit.bitwiseAND(F.col("bits")) != 0)
    return doc_fingerprints.join(F.broadcast(bitmap), is_set, "left_semi")


def _context(window_size: int) -> Column:
    """Return the words that can share a window with the word at ``start``, nearest first."""
    start = F.col("start")
    n_before = F.least(start, F.lit(window_size - 1))
    return F.struct(
        F.reverse(F.slice("words", start - n_before + 1, n_before)).alias("before"),
        F.slice("words", start + 1, window_size).alias("after"),
    )


def _count_matching_words(side: str) -> Column:
    """Return the common prefix length of the document and item contexts on one side."""
    doc_words = F.col("context")[side]
    item_words = F.col("item_context")[side]
    matches = F.zip_with(doc_words, item_words, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(matches, False), False).cast("int") - 1


def _words() -> Column:
    text = text_or_empty()
    # lower() is much faster than translate(), but would also change letters outside A-Z.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)
