import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa

from appmarts.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    collect_sorted,
    sort_rows,
    random_words,
    uses_python_workers,
    read_sample_rows,
    table,
)

COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def benchmark(spark, items):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def brute_force(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words, hits, matched_ids = alphanumeric_words(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids |= ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hits), sorted_ids, bool(hits) and 20 * len(
            hits
        ) >= len(words)


def test_matches_brute_force_across_item_lengths_and_edge_cases(spark):
    rng = random.Random(1)
    vocabulary = ["a", "B", "É", "é", "7", "中"]
    items = [
        (n, " ".join(rng.choices(vocabulary, k=n))) for n in [*range(2, 18), 40, 100]
    ]
    items += [
        (1, "X"),
        (200, None),
        (201, "?!"),
        (None, "nul byte"),
        items[-1],
        (202, "a " * 30),
    ]
    texts = [
        ", ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(30)
    ]
    for _, text in items[:18]:
        words = text.split()
        texts += [
            text,
            " ".join(words[1:]),
            "q " + "-".join(words[2:16]) + " q " + text,
        ]
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a " * 20_000]),
        (0, texts[0]),
        (0, "x"),
        (None, "x"),
    ]

    result = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert collect_sorted(result, *COLUMNS) == sort_rows(brute_force(docs, items))
    assert not uses_python_workers(result)


def test_contamination_threshold_is_five_percent_of_words(spark):
    rng = random.Random(2)
    item = random_words(rng, 30)
    docs = [
        (1, " ".join(random_words(rng, 247) + item[5:18])),
        (2, " ".join(random_words(rng, 248) + item[5:18])),
        (3, " ".join(item[:12])),
        (4, " ".join([*item[:14], "gap", *item[15:]]).upper()),
        (5, None),
    ]
    corpus = documents(spark, docs)
    items = benchmark(spark, [(9, " ".join(item))])
    assert collect_sorted(
        find_contamination(corpus, items), "doc_id", "passages", "contaminated"
    ) == [
        (1, [{"start": 247, "end": 260}], True),
        (2, [{"start": 248, "end": 261}], False),
        (3, [], False),
        (4, [{"start": 0, "end": 14}, {"start": 15, "end": 30}], True),
        (5, [], False),
    ]
    assert collect_sorted(drop_contaminated(corpus, items)) == collect_sorted(
        corpus.filter("doc_id IN (2, 3, 5)")
    )


def test_winnowing_is_sparse_and_covers_every_window(spark):
    words_df = table(
        spark,
        {"words": pa.list_(pa.string())},
        [(random_words(random.Random(3), 3000),)],
    )
    starts = [
        start
        for (start,) in collect_sorted(winnow(words_df.select("words"), [13]), "start")
    ]
    assert len(set(starts)) == len(starts) < 3000 / 4
    assert max(b - a for a, b in zip([-1, *starts], [*starts, 3000 - 5])) <= 8


def test_codegen_method_size_is_within_jit_limit(spark, capsys):
    words_df = spark.range(9).selectExpr("array(string(id)) AS words")
    winnow(words_df, [13, 8, 4, 2, 1]).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, sizes)) < 6000


def test_handles_empty_input(spark):
    docs = documents(spark, [(1, "some words")])
    items = benchmark(spark, [(1, "some words")])
    assert collect_sorted(find_contamination(docs, items.limit(0)), *COLUMNS) == [
        (1, 2, 0, [], False)
    ]
    assert collect_sorted(find_contamination(docs.limit(0), items)) == []


def test_job_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir(0.01), "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir(0.01), "benchmark", "item_id", "text")
    assert collect_sorted(
        benchmark_contamination(spark, sample_dir(0.01))
    ) == sort_rows(
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n, n_hit, ids, contaminated in brute_force(docs, items)
    )
