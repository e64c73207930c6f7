"""Allow or block pages by URL, using a curated site list and falling back to mined rules."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.corpus import read_table
from appmarts.llm.url_rules import MiningConfig, match_rules, mine_rules
from appmarts.operators.joins import broadcast_if_small, join_null_safe
from appmarts.scratch import materialize_to_table
from appmarts.sources.literals import create_literal_df

ALLOW, BLOCK = "allow", "block"

LIST_COLUMNS = "host string, path string, verdict string"
SITE_LIST = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

_PARTS = ("host", "path", "query")
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_part(url: Column, part: str) -> Column:
    """Extract the host (with A-Z lowercased), path or query after the first ``://``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    extracted = F.regexp_extract(
        F.coalesce(url, F.lit("")), _URL, _PARTS.index(part) + 1
    )
    lowercased = F.translate(extracted, string.ascii_uppercase, string.ascii_lowercase)
    return lowercased if part == "host" else extracted


def url_tokens(url: Column) -> Column:
    """Extract a URL's distinct lowercase words and numbers, e.g. ``host:casino``, ``path:2021``."""

    def tokenize_part(part: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(url_part(url, part)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, _PARTS)))


def classify_urls(
    pages: DataFrame,
    site_list: DataFrame,
    labelled_urls: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for every row.

    A ``site_list`` entry (``LIST_COLUMNS``) matches URLs on its host or any subdomain by path
    prefix. The longest match becomes the ``rule`` and sets the verdict. Unmatched URLs take the
    verdict of the best matching mined rule, ranked by confidence and then support, and are allowed
    if none matches. Ties resolve to blocking. Rules are mined from ``labelled_urls`` (``url``,
    ``verdict``), which defaults to the pages labelled by the site list.

    A null URL, or one without ``://``, has an empty host and path and no tokens. Site list entries
    containing nulls are ignored. Duplicate rows are preserved, and extra columns are ignored.
    """
    url = F.col("url")
    urls = materialize_to_table(
        _match_site_list(pages.select("url").distinct(), site_list)
    )
    examples = urls if labelled_urls is None else labelled_urls.select("url", "verdict")
    rules = mine_rules(examples.withColumn("tokens", url_tokens(url)), config)

    unmatched = urls.filter(F.col("rule").isNull()).select(
        "url", url_tokens(url).alias("tokens")
    )
    best_rule = F.max(F.struct("confidence", "support", "verdict", "rule_tokens"))
    mined_verdicts = (
        match_rules(unmatched, rules)
        .groupBy("url")
        .agg(
            best_rule["verdict"].alias("verdict"),
            F.concat_ws(" ", best_rule["rule_tokens"]).alias("mined_rule"),
        )
    )
    verdicts = urls.dropna(subset="rule").unionByName(
        mined_verdicts, allowMissingColumns=True
    )
    return join_null_safe(
        pages.select("page_id", "url"), verdicts, ["url"], "left"
    ).select(
        "page_id",
        url_part(url, "host").alias("host"),
        url_part(url, "path").alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "mined_rule",
    )


def page_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site list and the rules mined from it."""
    site_list = create_literal_df(spark, SITE_LIST, LIST_COLUMNS)
    return classify_urls(read_table(spark, input_dir, "pages"), site_list)


def _match_site_list(urls: DataFrame, site_list: DataFrame) -> DataFrame:
    """Return each URL with the ``rule`` and ``verdict`` of its longest match, or nulls if none."""
    entries = broadcast_if_small(
        site_list.select("host", "path", "verdict")
        .dropna()
        .toDF("domain", "prefix", "verdict")
    )
    max_labels = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parsed = urls.withColumns(
        {part: url_part(F.col("url"), part) for part in ("host", "path")}
    )
    suffixes = [
        F.substring_index("host", ".", -n_labels)
        for n_labels in range(1, max_labels + 1)
    ]
    exploded = parsed.withColumn(
        "ending", F.explode(F.array_distinct(F.array(*suffixes)))
    )

    join_condition = (F.col("ending") == F.col("domain")) & F.col("path").startswith(
        F.col("prefix")
    )
    rule = F.concat("domain", "prefix")
    longest_match = F.max(F.struct(F.length(rule), "verdict", rule.alias("rule")))
    return (
        exploded.join(entries, join_condition, "left")
        .groupBy("url")
        .agg(
            longest_match["rule"].alias("rule"),
            longest_match["verdict"].alias("verdict"),
        )
    )
