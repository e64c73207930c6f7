"""Detect license notices using a positional index of their rare words.

The first pass computes the document frequency of each license word. The second looks up each
document's highest-IDF license words, keeps positions where a template's other rare words occur at
the expected offsets, and verifies the key phrases there. Neither pass shuffles any text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.corpus import read_table
from appmarts.llm.license_index import MATCH_TYPE, LicenseIndex, LicenseVocabulary
from appmarts.llm.license_templates import MENTIONS, TEMPLATES, Template
from appmarts.llm.text_batches import text_chunks, text_udf


def build_index(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> LicenseIndex:
    """Build a template index using word IDF computed over all of ``docs``."""
    vocabulary = LicenseVocabulary(templates)
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for texts in text_chunks(batch["text"] for batch in batches):
            words, text_ids, _, _ = vocabulary.find(texts)
            counts[:vocab_size] += np.bincount(
                np.unique(text_ids * vocab_size + words) % vocab_size,
                minlength=vocab_size,
            )
            counts[vocab_size] += len(texts)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "word long, n long"
    )
    counts = np.zeros(vocab_size + 1)
    for word, n_docs in partial_counts.groupBy("word").sum("n").collect():
        counts[word] = n_docs
    return LicenseIndex(
        templates,
        vocabulary,
        1 + np.log((1 + counts[vocab_size]) / (1 + counts[:vocab_size])),
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``matches``, including overlaps.

    Each match has the ``template`` index, its ``label``, ``start`` and ``end`` word positions
    (zero-based, end exclusive) and its coverage as ``score``. Only A-Z are lowercased. Null and
    empty texts have no words. Duplicate rows are preserved, and other columns are ignored.
    """
    index = build_index(docs, templates)
    result = text_udf(index.scan, f"n_words long, matches array<{MATCH_TYPE}>")("text")
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each document's license labels, best score and short-mention positions."""

    def format_labels(matches: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(matches["label"])))

    mentions = F.filter("matches", lambda match: match["template"] < len(MENTIONS))
    return scan_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )
