import hashlib
import random
import string
from contextlib import closing

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from appmarts.llm import bpe_codec
from appmarts.llm.bpe import (
    decoded,
    encoded,
    load_vocabulary,
    encode_and_decode,
    token_digests,
)
from appmarts.llm.bpe_codec import Codec, Vocabulary
from appmarts.llm.bpe_words import (
    BLANK,
    LETTER,
    NUMBER,
    SPLIT_PATTERN,
    character_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    sort_rows,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    with closing(Codec(vocabulary)) as instance:
        yield instance


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken_encoder(vocabulary)


def tiktoken_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" 's\n")
        )
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text("'''stremvld  \n\u00a0\x1c.7²é😀", max_size=12), max_size=8
    )
)
def test_batch_split_matches_per_text_regex(vocabulary, texts):
    matches = [regex.findall(SPLIT_PATTERN, text or "") for text in texts]
    words = vocabulary.split(pa.array(["before", *texts], pa.string())[1:])
    assert words.to_pylist() == [[word.encode() for word in text] for text in matches]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")]
)
def test_character_classes_match_tiktoken(kind, pattern):
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matched = matcher.decode(matcher.encode_ordinary(all_chars))
    assert (character_classes() == kind).nonzero()[0].tolist() == list(
        map(ord, matched)
    )


def test_words_do_not_cross_text_boundaries(vocabulary):
    words = vocabulary.split(pa.array(["we'", "ll we'l", "l ", "a'll"]))
    expected = [
        [b"we", b"'"],
        [b"ll", b" we", b"'", b"l"],
        [b"l", b" "],
        [b"a", b"'ll"],
    ]
    assert words.to_pylist() == expected


def test_reencodes_words_evicted_from_cache(monkeypatch, vocabulary, expected_ids):
    monkeypatch.setattr(bpe_codec, "REMEMBERED_BYTES", 0)
    rng = random.Random(2)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(30)] + [
        "the"
    ]
    with closing(Codec(vocabulary)) as codec:
        for _ in range(5):
            text = " ".join(rng.choices(words, k=25))
            assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_encodes_very_long_words(codec, expected_ids):
    rng = random.Random(1)
    texts = [
        "a" * 50_001,
        " " * 9_999 + "x",
        "x" + "-=" * 4_000,
        "ha" * 3_333,
        "0" * 1_001,
    ]
    texts += [
        "".join(rng.choices(chars, k=20_000))
        for chars in (string.ascii_letters, "中文字的")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(3))
def test_matches_tiktoken_with_shuffled_ranks_and_small_windows(monkeypatch, seed):
    monkeypatch.setattr(bpe_codec, "WINDOW_BYTES", 8)
    rng = random.Random(seed)
    multibyte = {
        "".join(rng.choices("ab", k=rng.randint(2, 7))).encode() for _ in range(60)
    }
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(multibyte), len(multibyte)
    )
    vocabulary = Vocabulary(
        {token: rank for rank, token in enumerate(tokens)}, r"\S+|\s"
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(12)]
    with closing(Codec(vocabulary)) as codec:
        ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(tiktoken_encoder(vocabulary), texts))


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, 60_000]]))


def test_handles_edge_cases_and_empty_input(spark, vocabulary, expected_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|> it's  12\x1c\u00a0 "]),
        (4, "x"),
        (None, "y"),
    ]
    expected = sort_rows(
        (i, expected_ids(text), (text or "").encode()) for i, text in rows
    )
    docs = documents(spark, rows)
    assert collect_sorted(encode_and_decode(docs, vocabulary)) == expected
    ids = encoded(F.col("text"), vocabulary)
    two_step_result = docs.select(
        "doc_id", ids.alias("ids"), decoded(ids, vocabulary).alias("bytes")
    )
    assert collect_sorted(two_step_result) == expected
    assert collect_sorted(encode_and_decode(docs.limit(0), vocabulary)) == []


def test_job_on_sample_data(spark, sample_dir, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        parts = ",".join(map(str, ids)), text
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    docs = read_sample_rows(sample_dir(0.01), "documents", "doc_id", "text")
    result = token_digests(spark, sample_dir(0.01))
    assert collect_sorted(result) == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    )
