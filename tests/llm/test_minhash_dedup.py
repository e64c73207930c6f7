import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from appmarts.llm import minhash_dedup
from appmarts.llm.minhash_dedup import (
    document_duplicates,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from appmarts.llm.shingles import ShingleSets, SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    sort_rows,
    min_reachable_ids,
    random_words,
    read_sample_rows,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(docs, threshold_pct):
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingles(text) for _, text in docs]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return sort_rows(
        (doc_id, len(shingle_set), cluster_id, doc_id == cluster_id)
        for doc_id, shingle_set, cluster_id in zip(
            ids, shingle_sets, min_reachable_ids(ids, edges), strict=True
        )
    )


def make_edge_case_corpus():
    """Build near-threshold clusters, a chain, near duplicates within boilerplate, and edge cases."""
    rng = random.Random(1)
    base = random_words(rng, 100)
    boilerplate = random_words(rng, 90)
    long_doc = random_words(rng, 30_000)
    word_lists = [replace_random_words(rng, base, rng.randint(1, 3)) for _ in range(70)]
    word_lists += [replace_random_words(rng, words, 1) for words in word_lists[:30]]
    word_lists += [
        boilerplate + random_words(rng, rng.randint(5, 25)) for _ in range(60)
    ]
    word_lists += [replace_random_words(rng, words, 1) for words in word_lists[-10:]]
    word_lists += [long_doc[start : start + 100] for start in range(0, 120, 6)]
    word_lists += [long_doc, replace_random_words(rng, long_doc, 50)]
    word_lists += [
        long_doc[200:224],
        long_doc[200:221],
        long_doc[300:324],
        long_doc[300:320],
    ]
    word_lists += [["a", "b"], ["A", "b"], ["a", "b", "\x00"], ["a"] * 5, ["a"] * 50]
    texts = [rng.choice(" \n").join(words) for words in word_lists] + EDGE_CASE_TEXTS
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*docs, docs[0], (docs[1][0], "another text under a repeated id")]


@pytest.mark.parametrize(("crowded", "block_texts"), [(32, 500), (3, 4), (10**6, 7)])
def test_matches_brute_force_regardless_of_bucket_splitting(
    spark, monkeypatch, crowded, block_texts
):
    monkeypatch.setattr(minhash_dedup, "CROWDED_BUCKET", crowded)
    monkeypatch.setattr(minhash_dedup, "BLOCK_TEXTS", block_texts)
    docs = make_edge_case_corpus()
    result = cluster_near_duplicates(documents(spark, docs), SimilarityConfig(85))
    assert collect_sorted(result) == brute_force(docs, 85)


def test_min_max_signatures_give_unbiased_jaccard_estimate():
    rng = random.Random(2)
    texts = []
    for _ in range(2000):
        words = random_words(rng, 204)
        texts += [" ".join(words[:184]), " ".join(words[20:])]
    shingle_sets = ShingleSets(pa.array(texts), 5)
    signatures = shingle_sets.signatures(100)
    matches = signatures[..., ::2] == signatures[..., 1::2]
    assert matches.mean(axis=(0, 2)) == pytest.approx([0.8, 0.8], abs=0.01)
    # The variance should be comparable to that of 200 independent MinHash values.
    assert matches.mean(axis=(0, 1)).var() < 1.15 * 0.8 * 0.2 / 200
    buckets = np.array(shingle_sets.buckets(50).to_pylist())
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    a, b, c = (random_words(rng, 100) for _ in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, replace_random_words(rng, a, 1)),
        (None, b),
        (None, b),
        (9, c),
    ]
    docs = documents(
        spark, [*((i, " ".join(words)) for i, words in rows), (1, None), (2, None)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id") == [(1,), (2,), (5,), (9,), (None,)]


def test_handles_empty_input(spark):
    assert collect_sorted(cluster_near_duplicates(documents(spark, []))) == []


def test_job_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir(0.001), "documents", "doc_id", "text")
    assert collect_sorted(document_duplicates(spark, sample_dir(0.001))) == brute_force(
        docs, 85
    )
