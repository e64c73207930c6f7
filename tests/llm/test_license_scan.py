import random

import pytest

from appmarts.llm.license_scan import document_licenses, scan_licenses
from appmarts.llm.license_templates import MENTIONS, TEMPLATES, Template
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    collect_sorted,
    sort_rows,
    read_sample_rows,
)

PHRASES = {
    "mit": ["under", "the", "mit", "license"],
    "apache-2": ["apache", "license", "version", "2"],
    "cc-by-nc": ["cc", "by", "nc"],
}

# A synthetic licence notice for the tests.
GARDEN = Template(
    "garden",
    "Anyone may [dig this garden] and plant beans, leeks, onions or quinces there, provided that"
    " [the gate stays shut] after dusk",
    min_coverage=0.7,
)


def find_mentions(text):
    words = alphanumeric_words(text)
    return [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + len(phrase)] == phrase
    ]


def test_mentions_match_brute_force_search(spark):
    rng = random.Random(1)
    fragments = [
        "under the",
        "MIT",
        "License",
        "apache license",
        "version",
        "2.0",
        "CC",
        "by-nc",
        "É",
    ]
    texts = [
        rng.choice(" \n_").join(rng.choices(fragments, k=rng.randint(1, 80)))
        for _ in range(300)
    ]
    texts += ["cc by", "nc", "cc by nc " * 30_000, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), *[(None, "cc by nc")] * 2]
    actual = [
        (
            doc_id,
            n,
            [
                (m["start"], m["label"])
                for m in matches
                if m["template"] < len(MENTIONS)
            ],
        )
        for doc_id, n, matches in collect_sorted(scan_licenses(documents(spark, rows)))
    ]
    assert actual == sort_rows(
        (i, len(alphanumeric_words(t)), find_mentions(t)) for i, t in rows
    )


def test_detects_each_template_in_code_comment_with_only_its_label(spark):
    texts = [
        "/* Notice: " + template.text.replace(" ", "\n * ") for template in TEMPLATES
    ]
    for index, _, matches in collect_sorted(
        scan_licenses(documents(spark, enumerate(texts)))
    ):
        assert {match["label"] for match in matches} == {TEMPLATES[index].label}
        assert (index, 1, 1.0) in [
            (m["template"], m["start"], m["score"]) for m in matches
        ]


def test_allows_rewording_except_in_key_phrases(spark):
    texts = [
        GARDEN.text.replace("leeks", "red and green peppers"),
        GARDEN.text.replace("stays shut", "stays not shut"),
        GARDEN.text.replace("provided", "word " * 20),
        "dig this garden " + "word " * 10 + "the gate stays shut",
    ]
    (_, _, [match]), *other_rows = collect_sorted(
        scan_licenses(documents(spark, enumerate(texts)), [GARDEN])
    )
    assert 0.9 < match["score"] < 1
    assert [matches for _, _, matches in other_rows] == [[], [], []]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), [Template("vague", "some words")])


def test_handles_empty_input(spark):
    assert collect_sorted(scan_licenses(documents(spark, []))) == []


def test_job_on_sample_data(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir(0.01), "documents", "doc_id", "text"))
    rows = collect_sorted(document_licenses(spark, sample_dir(0.01)))
    assert len(rows) == len(texts)
    for doc_id, n_words, n_base, first, last, base_labels, labels, score in rows:
        starts = [start for start, _ in find_mentions(texts[doc_id])]
        expected = sorted({label for _, label in find_mentions(texts[doc_id])})
        assert (n_words, n_base) == (
            len(alphanumeric_words(texts[doc_id])),
            len(starts),
        )
        assert (first, last) == (min(starts, default=None), max(starts, default=None))
        assert base_labels == ",".join(expected) and set(expected) <= set(
            labels.split(",")
        )
        assert ("gpl-3" in labels) == ("gnu" in alphanumeric_words(texts[doc_id]))
        assert score == (1.0 if labels else 0.0)
