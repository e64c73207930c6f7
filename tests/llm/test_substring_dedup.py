import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from appmarts.llm import substring_dedup
from appmarts.llm.arrays import lengths_to_offsets
from appmarts.llm.substring_dedup import remove_duplicate_substrings, repeated_passages
from appmarts.llm.suffix_arrays import TieredSuffixIndex, EntryLayout, spans_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    sort_rows,
    random_words,
    read_sample_rows,
)


def flag_removed_bytes(docs, min_length):
    """Yield a per-byte mask for each document, marking substrings also found under a lower ID."""
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in docs:
        flags = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + min_length]] < doc_id:
                flags[start : start + min_length] = b"\x01" * min_length
        yield flags


def brute_force(docs, min_length=50):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for (doc_id, data), flags in zip(
        encoded, flag_removed_bytes(encoded, min_length), strict=True
    ):
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), flags.__getitem__)
            if is_removed
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, flags, strict=True) if not is_removed
        )
        yield doc_id, len(data), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], deduplicated


def make_suffix_array(layout, docs):
    ids, texts = zip(*docs, strict=True)
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    segments = layout.stretches(data, offsets)
    return layout.suffix_array(
        layout.entries(data, offsets, segments, np.array(ids), np.zeros(len(ids)))
    )


def make_edge_case_corpus():
    rng = random.Random(1)
    base_words = random_words(rng, 120, "abcdéü中")
    boilerplate = " ".join(random_words(rng, 12))
    line = "".join(rng.choices("abcdefgh", k=50))
    texts = [
        " ".join(replace_random_words(rng, base_words, rng.randint(0, 6)))
        for _ in range(25)
    ]
    texts += [
        " ".join([*random_words(rng, 9), boilerplate, *random_words(rng, 9)])
        for _ in range(60)
    ]
    texts += [
        f"1{line}1",
        f"2{line[:49]}2",
        f"3{line}3{line}",
        line[:25],
        line[25:],
        line,
    ]
    texts += [
        "\x00" * 49,
        "\x00" * 60,
        "\x00" * 70,
        "ab" * 40_000,
        "ba" * 200,
        *EDGE_CASE_TEXTS,
    ]
    ids = rng.sample(range(-200, 200), len(texts))
    same_id_text = " ".join(random_words(rng, 40))
    id_edge_cases = [
        (2**62, same_id_text),
        (2**62, same_id_text),
        (2**62, f"{same_id_text} {texts[0]}"),
        (None, texts[0]),
    ]
    return [*zip(ids, texts, strict=True), *id_edge_cases]


@settings(max_examples=150, deadline=None)
@given(
    pieces=st.lists(st.binary(min_size=1, max_size=25), min_size=1, max_size=4),
    length=st.integers(16, 40),
    rng=st.randoms(use_true_random=True),
)
def test_index_finds_all_duplicates_regardless_of_batch_order(pieces, length, rng):
    texts = [b"".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(8)]
    texts += [rng.choice(pieces)[:5] * rng.randint(5, 40) for _ in range(4)]
    docs = rng.sample(list(enumerate(texts)), len(texts))
    layout = EntryLayout(length)
    index, spans = TieredSuffixIndex(layout), []
    for batch_start in range(0, len(docs), 2):
        suffix_array, batch_duplicates = make_suffix_array(
            layout, docs[batch_start : batch_start + 2]
        )
        spans += map(spans_of, [batch_duplicates, *index.add(suffix_array)])
    spans += map(spans_of, index.finish())
    flags = [bytearray(len(text)) for text in texts]
    for doc_id, _, start, end in np.concatenate(spans).tolist():
        flags[doc_id][start:end] = b"\x01" * (end - start)
    assert flags == list(flag_removed_bytes(list(enumerate(texts)), length))


def test_index_has_logarithmic_level_count_and_deduplicates_passages():
    rng, layout = random.Random(2), EntryLayout(50)
    index = TieredSuffixIndex(layout)
    texts = [rng.randbytes(700) for _ in range(100)]
    for doc_id, text in enumerate(texts):
        list(index.add(make_suffix_array(layout, [(doc_id, text)])[0]))
        assert len(index.levels) <= (doc_id + 1).bit_length() + 1
    entry_count = sum(map(len, index.levels))
    assert entry_count < 100 * 700 / 10
    list(index.add(make_suffix_array(layout, list(enumerate(texts, 100)))[0]))
    assert sum(map(len, index.levels)) == entry_count


def test_periodic_text_produces_few_entries():
    suffix_array, _ = make_suffix_array(
        EntryLayout(50), [(1, b" " * 50_000 + b"-=" * 50_000)]
    )
    assert len(suffix_array) < 100


@pytest.mark.parametrize(("passes", "hot_sample"), [(3, 0.0), (1, 1.0)])
def test_matches_brute_force_with_and_without_hot_keys(
    spark, monkeypatch, passes, hot_sample
):
    monkeypatch.setattr(substring_dedup, "HOT_SAMPLE", hot_sample)
    monkeypatch.setattr(substring_dedup, "HOT_SURROUNDINGS", 3)
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 700)
    monkeypatch.setattr(substring_dedup, "ARRAY_ENTRIES", 500)
    monkeypatch.setattr(substring_dedup, "LEVEL_ENTRIES", 10)
    docs = make_edge_case_corpus()
    result = remove_duplicate_substrings(documents(spark, docs), passes=passes)
    assert collect_sorted(result) == sort_rows(brute_force(docs))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(remove_duplicate_substrings(documents(spark, []), passes=1))
        == []
    )


def test_job_matches_brute_force_on_sample_tables(spark, sample_dir):
    docs = read_sample_rows(sample_dir(0.001), "documents", "doc_id", "text")
    assert collect_sorted(repeated_passages(spark, sample_dir(0.001))) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force(docs)
    )
