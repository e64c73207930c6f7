"""Corpus preparation pipeline that turns raw documents into token IDs.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
but the last preserve their input columns, including any extra ones. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.cli import main
from appmarts.llm.bpe import load_vocabulary, encode_and_decode
from appmarts.llm.corpus import prepare_session, read_table
from appmarts.llm.decontamination import drop_contaminated
from appmarts.llm.language_id import fit_languages, keep_known_languages
from appmarts.llm.minhash_dedup import drop_near_duplicates
from appmarts.llm.pseudonyms import get_secret_key, pseudonymize
from appmarts.scratch import materialize_to_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in languages learned from the rows with a ``lang`` label.

    Null texts and texts with no letters are dropped. If no row is labelled, there is no training
    data, so all remaining documents are kept.
    """
    prepare_session(spark)
    return keep_known_languages(docs, fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster.

    Two texts are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    prepare_session(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` if present. No rows are dropped."""
    prepare_session(spark)
    pseudonymized = pseudonymize(docs, get_secret_key(spark))
    if "n_chars" in docs.columns:
        return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))
    return pseudonymized


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and the ``text`` decoded from the tokens.

    A null text produces no tokens and decodes to an empty string.
    """
    prepare_session(spark)
    return encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        F.col("decoded").cast("string").alias("text"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pseudonyms", hide_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run language ID, deduplication, decontamination, pseudonymization and tokenization.

    Intermediate results are materialized in the shared scratch directory between stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize_to_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
