import random
import zlib

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from appmarts.llm.language_id import (
    document_languages,
    fit_languages,
    identify_languages,
    keep_known_languages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    read_sample_rows,
    table,
)

# Three synthetic languages with overlapping alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ahlmnoéü"}


def random_text(rng, lang, n_words):
    return " ".join(random_words(rng, n_words, LETTERS.get(lang, "абвгдежз")))


def make_labelled_df(spark, rows):
    return table(spark, {"lang": pa.string(), "text": pa.string()}, rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(lang, random_text(rng, lang, 2000)) for lang in LETTERS for _ in range(3)]
    return fit_languages(
        make_labelled_df(spark, [*rows, (None, "zzz"), ("aa", None), ("aa", "")])
    )


def test_estimates_proportions_and_omits_absent_languages(spark, model):
    rng = random.Random(2)
    doc_specs = [
        {"aa": 500},
        {"bb": 350, "aa": 150},
        {"cc": 250, "aa": 150, "bb": 100},
        {"cc": 6},
    ]
    doc_specs += [{"bb": 200, "unknown": 300}, {"aa": 1000, "cc": 200_000}]
    texts = [
        " ".join(random_text(rng, *part) for part in spec.items()) for spec in doc_specs
    ]
    rows = collect_sorted(identify_languages(documents(spark, enumerate(texts)), model))
    for spec, (_, lang, score, mixture) in zip(doc_specs, rows, strict=True):
        shares = {
            name: n / sum(spec.values()) for name, n in spec.items() if name in LETTERS
        }
        assert {part["lang"]: part["share"] for part in mixture} == pytest.approx(
            shares, abs=0.15
        )
        assert (lang, score) == (max(shares, key=shares.get), mixture[0]["share"])


def test_predictions_are_independent_of_partitioning(spark, model):
    rng = random.Random(3)
    texts = [
        random_text(rng, "aa", rng.randint(1, 30)) + random_text(rng, "bb", n)
        for n in range(30)
    ]
    docs = documents(spark, enumerate(texts))
    multi_partition, single_partition = (
        identify_languages(docs.repartition(n), model) for n in (7, 1)
    )
    assert collect_sorted(multi_partition) == collect_sorted(single_partition)


def test_handles_edge_cases_and_empty_input(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "12 345"]), (None, "abc"), (None, "abc")]
    predictions = collect_sorted(identify_languages(documents(spark, rows), model))
    for (_, text), (_, lang, score, _) in zip(rows, predictions, strict=True):
        assert lang in (LETTERS if any(map(str.isalpha, text or "")) else ["und"])
        assert 0 <= score <= (lang != "und")
    assert collect_sorted(identify_languages(documents(spark, []), model)) == []


def test_filter_keeps_known_languages_even_when_mixed(spark, model):
    rng = random.Random(4)
    mixed = " ".join(random_text(rng, lang, 50) for lang in LETTERS)
    texts = [
        random_text(rng, "aa", 20).upper(),
        mixed,
        random_text(rng, "unknown", 50),
        "123",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_sorted(keep_known_languages(docs, model)) == collect_sorted(
        docs.filter("doc_id < 2")
    )

    empty_model = fit_languages(make_labelled_df(spark, []))
    assert {
        row[1] for row in collect_sorted(identify_languages(docs, empty_model))
    } == {"und"}
    assert collect_sorted(keep_known_languages(docs, empty_model)) == collect_sorted(
        docs.filter("doc_id < 3")
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(read_sample_rows(sample_dir(0.01), "documents", "doc_id", "lang"))
    rows = collect_sorted(document_languages(spark, sample_dir(0.01)))
    assert [row[1] for row in rows] == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in sorted(labels)
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, *_ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    docs = pq.read_table(f"{sample_dir(0.01)}/documents.parquet")
    held_out = pc.is_in(docs["doc_id"], pa.array([row[0] for row in rows if row[1]]))
    corrupted_labels = pc.if_else(held_out, "xx", docs["lang"])
    mislabelled = docs.drop_columns("lang").append_column("lang", corrupted_labels)
    pq.write_table(mislabelled, tmp_path / "documents.parquet")
    assert collect_sorted(document_languages(spark, str(tmp_path))) == rows
