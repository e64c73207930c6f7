"""All sites in this file are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from appmarts.llm.url_filter import SITE_LIST, classify_urls, page_verdicts
from appmarts.llm.url_rules import MiningConfig, mine_rules
from tests.llm.support import collect_sorted, read_sample_rows, table

TEXT = pa.string()


def pages(spark, urls):
    return table(spark, {"page_id": pa.int64(), "url": TEXT}, urls)


def make_site_list(spark, entries=SITE_LIST):
    return table(spark, {"host": TEXT, "path": TEXT, "verdict": TEXT}, entries)


def brute_force_rules(examples, min_support_count, min_confidence):
    itemset_counts, rule_counts = Counter(), Counter()
    for _, tokens, verdict in examples:
        for size in (1, 2, 3):
            itemset_counts.update(combinations(tokens, size))
            rule_counts.update(
                (subset, verdict) for subset in combinations(tokens, size)
            )
    confidence_by_rule = {
        rule: count / itemset_counts[rule[0]]
        for rule, count in rule_counts.items()
        if count >= min_support_count
        and count / itemset_counts[rule[0]] >= min_confidence
    }
    return {
        (tokens, verdict): confidence
        for (tokens, verdict), confidence in confidence_by_rule.items()
        if all(
            confidence_by_rule.get((subset, verdict), 0) < confidence
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    }


def test_parses_host_and_path_and_applies_longest_match(spark):
    cases = [
        (
            "https://M.Example.ORG/es/a?b#c",
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x ://COM/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("ftp://É.com/fr/#", "É.com", "/fr/", "com/fr/", "allow"),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
        ("://" + "a." * 50_000 + "org/", "a." * 50_000 + "org", "/", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (None, cases[0]), (None, cases[0])]
    edge_case_entries = [
        ("tie.net", "/", "allow"),
        ("tie.net", "/", "block"),
        (None, "/", "block"),
    ]
    entries = make_site_list(spark, [*SITE_LIST, *edge_case_entries, SITE_LIST[0]])
    result = classify_urls(pages(spark, [(i, case[0]) for i, case in rows]), entries)
    assert collect_sorted(result.drop("mined_rule")) == [
        (i, *case[1:]) for i, case in rows
    ]


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    examples = []
    for number in range(300):
        tokens = sorted(rng.sample("abcdefghijklmn", rng.randint(0, 13)))
        is_blocked = {"a", "g", "n"} <= set(tokens) or (
            "b" in tokens and rng.random() < 0.8
        )
        examples.append((str(number), tokens, "block" if is_blocked else "allow"))
    edge_cases = [examples[0]] * 100 + [
        ("unlabelled", ["a"], None),
        (None, ["a"], "block"),
    ]
    schema = {"url": TEXT, "tokens": pa.list_(TEXT), "verdict": TEXT}
    labelled = table(spark, schema, examples + edge_cases)
    rules = mine_rules(
        labelled, MiningConfig(min_support=0.1, min_confidence=0.8)
    ).collect()
    actual = {
        (tuple(rule.rule_tokens), rule.verdict): rule.confidence for rule in rules
    }
    assert actual == pytest.approx(brute_force_rules(examples, 30, 0.8))
    assert actual[("a", "g", "n"), "block"] == 1


def test_multi_token_rule_is_mined_and_applied_to_unseen_sites(spark):
    verdict_by_name = {
        "free-bets": "block",
        "free-books": "allow",
        "bets-history": "allow",
    }
    examples = [
        (f"http://{name}.s{n}.net/", verdict_by_name[name])
        for name in verdict_by_name
        for n in range(10)
    ]
    # This many shared tokens would make FP-growth generate a billion itemsets.
    shared_path = "/".join(f"{n}" for n in range(10, 40))
    examples += [(f"http://m{n}.io/{shared_path}", "block") for n in range(5)]
    urls = [
        "http://bets.free.info/",
        "http://free.info/",
        "http://free-bets.org/",
        "http://x.y/39",
    ]
    labelled = table(spark, {"url": TEXT, "verdict": TEXT}, examples)
    result = classify_urls(
        pages(spark, enumerate(urls)), make_site_list(spark), labelled
    )
    assert collect_sorted(result, "page_id", "verdict", "mined_rule") == [
        (0, "block", "host:bets host:free"),
        (1, "allow", None),
        (2, "allow", None),
        (3, "block", "path:39"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(classify_urls(pages(spark, []), make_site_list(spark, []))) == []
    )


def test_job_applies_site_list_to_sample_tables(spark, sample_dir):
    urls = dict(read_sample_rows(sample_dir(0.01), "pages", "page_id", "url"))
    rows = collect_sorted(page_verdicts(spark, sample_dir(0.01)))
    assert len(rows) == len(urls)
    for page_id, host, path, rule, verdict, mined_rule in rows:
        assert f"://{host}{path}" in urls[page_id]
        matches = [
            (len(domain + prefix), domain + prefix, listed_verdict)
            for domain, prefix, listed_verdict in SITE_LIST
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        if matches:
            assert (rule, verdict) == max(matches)[1:]
        else:
            assert rule is None and (mined_rule or verdict == "allow")
