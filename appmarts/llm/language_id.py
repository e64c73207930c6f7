"""Language identification with support for multilingual documents.

Documents are modeled as mixtures, following Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents" (2014). Each short span comes from one language and is
scored by its byte n-gram likelihood. Expectation-maximization (EM) estimates the proportions, and
languages are added greedily while the log-likelihood gain exceeds a penalty. A uniform background
component accounts for text that fits none of the trained languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.arrays import lengths_to_offsets, sliding_byte_view, places
from appmarts.llm.corpus import read_table
from appmarts.llm.text_batches import (
    SPACE,
    folding_table,
    concat_utf8,
    text_chunks,
    text_udf,
)

UNDETERMINED = "und"

ORDERS = (2, 3, 4)
BUCKET_BITS = 16
# With the settings above, a model uses 0.75 MB per language. Training fails above this limit.
MAX_LANGUAGES = 256
# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
SMOOTHING = 0.05

SPAN_BYTES = 32
EM_STEPS = 8

_LETTERS_ONLY = folding_table(byte for byte in range(128) if not chr(byte).isalpha())
_PREDICTION = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, indexed by language, order and bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(labeled_docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the full ``text`` of all rows with a non-null ``lang``.

    Each task emits at most one count per language, order and bucket, regardless of input size.
    """
    labeled_docs = labeled_docs.select("lang", "text").dropna()
    lang_rows = (
        labeled_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = sorted(row.lang for row in lang_rows)
    shape = (len(languages), len(ORDERS), 1 << BUCKET_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_counts = counts[languages.index(lang.as_py())]
                for texts in text_chunks(
                    [batch["text"].filter(pc.equal(batch["lang"], lang))]
                ):
                    for order_index, buckets in enumerate(_ngrams(texts)[0]):
                        lang_counts[order_index] += np.bincount(
                            buckets, minlength=shape[2]
                        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = labeled_docs.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape, np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    return LanguageModel(
        languages, np.log((1 - SMOOTHING) * frequencies + SMOOTHING / shape[2])
    )


def predict_languages(
    text: Column, model: LanguageModel, penalty: float = 2.0
) -> Column:
    """Return a struct of ``lang_pred``, its proportion as ``score``, and the full ``mixture``.

    The mixture lists the selected languages by descending share; any remainder belongs to the
    background component. Each additional language must improve the log-likelihood by more than
    ``penalty`` times the log of the text length. Ties are broken by likelihood, then by name.
    Predicts ``und`` with a score of 0 if the text is null or has no letters, or the model is empty.
    """

    def predict(texts: pa.Array) -> pa.Array:
        rows = [{"lang_pred": UNDETERMINED, "score": 0.0, "mixture": []}] * len(texts)
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if model.languages and len(valid_indices):
            spans = _Spans(texts.take(valid_indices), model)
            shares = spans.select_mixture(penalty)[:-1].T
            log_likelihoods = spans.single_fits[:-1].T
            for row, text_shares, ranking in zip(
                valid_indices, shares, np.lexsort((-log_likelihoods, -shares))
            ):
                ranked = [
                    (model.languages[index], min(text_shares[index], 1.0))
                    for index in ranking
                ]
                mixture = [
                    {"lang": lang, "share": share} for lang, share in ranked if share
                ]
                rows[row] = {
                    "lang_pred": ranked[0][0],
                    "score": ranked[0][1],
                    "mixture": mixture,
                }
        component_type = pa.struct({"lang": pa.string(), "share": pa.float64()})
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "mixture": pa.list_(component_type),
        }
        return pa.array(rows, pa.struct(fields))

    return text_udf(predict, _PREDICTION)(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_languages`` fields for each row, including duplicates."""
    result = predict_languages(F.col("text"), model)
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep rows where the model's languages have a combined share of at least ``min_share``.

    Texts that mix known languages are kept. Null texts and texts without letters are dropped; if
    the model has no languages, all other rows are kept. All columns are preserved.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    shares = predict_languages(F.col("text"), model)["mixture"]["share"]
    return docs.filter(
        F.aggregate(shares, F.lit(0.0), lambda acc, x: acc + x) >= min_share
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict languages for all documents, excluding the ``held_out`` third from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def _ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order buckets of n-grams starting in or just before a word, and text offsets."""
    raw, offsets = concat_utf8(pc.utf8_lower(texts), " ", " " * (max(ORDERS) - 1))
    ngrams = sliding_byte_view(
        np.frombuffer(raw.translate(_LETTERS_ONLY), np.uint8), "<u4"
    ).copy()
    positions = np.flatnonzero(ngrams.astype(np.uint16) != SPACE * 0x0101)
    ngrams = ngrams[positions]
    buckets = [
        ((ngrams & ((1 << 8 * order) - 1)) * 0x9E3779B1 >> (32 - BUCKET_BITS)).astype(
            np.intp
        )
        for order in ORDERS
    ]
    return buckets, np.searchsorted(positions, offsets)


class _Spans:
    """Span likelihoods, with one row per mixture component. Each text must contain a letter."""

    def __init__(self, texts: pa.Array, model: LanguageModel):
        buckets, offsets = _ngrams(texts)
        self.lengths = np.diff(offsets)
        self.counts = -(-self.lengths // SPAN_BYTES)
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        text_ids, span_indices = places(self.counts)
        # Spans within a text have equal length, so span proportions equal text proportions.
        starts = (
            offsets[text_ids]
            + span_indices * self.lengths[text_ids] // self.counts[text_ids]
        )

        log_likelihoods = [
            np.add.reduceat(sum(map(np.take, tables, buckets)), starts)
            for tables in model.log_probabilities
        ]
        uniform = (
            -np.log(1 << BUCKET_BITS)
            * len(ORDERS)
            * np.diff(starts, append=offsets[-1])
        )
        # Each byte appears in several n-grams; rescale to avoid overcounting the evidence.
        log_likelihoods = np.array([*log_likelihoods, uniform]) / sum(ORDERS)
        self.single_fits = self._per_text(log_likelihoods)
        self.likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))

    def select_mixture(self, penalty: float) -> np.ndarray:
        """Return each text's mixture proportions, with zeros for unselected components."""
        full_shares, _ = self._maximise(np.ones(self.single_fits.shape, bool))
        share_ranks = np.argsort(
            np.argsort(-full_shares, axis=0, kind="stable"), axis=0
        )
        best_shares, prev_log_likelihood = self._maximise(share_ranks < 1, steps=0)
        is_improving = np.ones(len(self.counts), bool)
        for n_components in range(2, len(best_shares) + 1):
            shares, log_likelihood = self._maximise(share_ranks < n_components)
            is_improving &= log_likelihood - prev_log_likelihood > penalty * np.log(
                self.lengths
            )
            if not is_improving.any():
                break
            best_shares = np.where(is_improving, shares, best_shares)
            prev_log_likelihood = log_likelihood
        return best_shares

    def _maximise(
        self, allowed: np.ndarray, steps: int = EM_STEPS
    ) -> tuple[np.ndarray, ...]:
        """Run EM on the allowed components; return proportions and per-text log-likelihoods."""
        shares = allowed / allowed.sum(axis=0)
        for _ in range(steps):
            joint = self._joint(shares)
            shares = self._per_text(joint / joint.sum(axis=0)) / self.counts
        return shares, self._per_text(np.log(self._joint(shares).sum(axis=0)))

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.counts, axis=1)

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts, axis=-1)
