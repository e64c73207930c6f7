"""Small test corpora and brute-force reference helpers. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "Éa ÉA éa",
    "nul\x00 byte",
    "😀 中文 текст",
    "x",
    None,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row digest node result words start end kept count version spans bucket component n_words"
    " token tokens verdict rule host path vector position length rank block score secrets"
).split()


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Build a two-partition DataFrame with extra columns that expose column name collisions."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(schema))
    ).repartition(2)
    extra_columns = [name for name in CLASHING_COLUMNS if name not in schema]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows."""
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, ordered by ``sort_rows``."""
    rows = df.select(*columns or df.columns).toArrow().to_pylist()
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their first value, nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))


def read_sample_rows(sf_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{sf_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def random_words(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of 2 to 11 letters."""
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` of them replaced at random."""
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        (edited[position],) = random_words(rng, 1)
    return edited


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    """Split text into words the same way as the licence scan and decontamination."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def min_reachable_ids(ids: list[int], edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [min(ids[node] for node in component) for component in components]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
