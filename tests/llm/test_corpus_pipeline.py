"""Tests for the corpus pipeline. All texts and personal data in this file are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from appmarts.scratch import materialize_to_table
from tests.llm.support import (
    CLASHING_COLUMNS,
    replace_random_words,
    collect_sorted,
    random_words,
)

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
} | dict.fromkeys(CLASHING_COLUMNS, pa.string())

EMAIL_ADDRESS = "jo.doe7@example.com"


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a function that writes (doc_id, text, lang) rows and benchmark texts to Parquet."""

    def write_corpus(rows, items):
        records = [dict(zip(DOCUMENT_SCHEMA, row, strict=False)) for row in rows]
        docs = pa.Table.from_pylist(records, pa.schema(DOCUMENT_SCHEMA))
        pq.write_table(docs, tmp_path / "documents.parquet")
        ids = pa.array(range(len(items)), pa.int64())
        texts = pa.array(items, pa.string())
        pq.write_table(
            pa.table({"item_id": ids, "text": texts}), tmp_path / "benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_takes_effect_and_preserves_columns(spark, corpus_dir):
    rng = random.Random(1)
    clean_words = random_words(rng, 200)
    benchmark_words = random_words(rng, 20)
    texts = {
        1: clean_words,
        2: replace_random_words(rng, clean_words, 2),
        3: random_words(rng, 50) + benchmark_words,
        4: [*random_words(rng, 50), EMAIL_ADDRESS],
        5: random_words(rng, 30) * 2000,
        None: random_words(rng, 50),
    }
    rows = [
        (doc_id, " ".join(words), "aa" if doc_id else None)
        for doc_id, words in texts.items()
    ]
    rows += [
        rows[0],
        (6, None, "aa"),
        (7, "", "aa"),
        (8, "совсем другой язык " * 9, None),
    ]
    input_dir = corpus_dir(rows, [" ".join(benchmark_words)])

    docs, ids_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_SCHEMA)
        docs = materialize_to_table(stage(spark, docs, input_dir))
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert ids_by_stage == [
        [1, 1, 2, 3, 4, 5, None],
        [1, 3, 4, 5, None],
        *[[1, 4, 5, None]] * 3,
    ]

    output_texts = {
        doc_id: text
        for doc_id, text, n, ids in collect_sorted(docs)
        if n == len(ids) > 0
    }
    assert [output_texts[doc_id] for doc_id in (1, 5)] == [
        " ".join(texts[doc_id]) for doc_id in (1, 5)
    ]
    assert EMAIL_ADDRESS not in output_texts[4] and output_texts[4].endswith(
        "@example.com"
    )


def test_handles_empty_input(spark, corpus_dir):
    assert collect_sorted(corpus_pipeline.run(spark, corpus_dir([], []))) == []
