"""Format-preserving pseudonymization of PII.

Validated numbers, dates and email addresses are permuted within their format using a secret key.
The text remains realistic for training, and each value maps to the same pseudonym in all documents
without a lookup table or a shuffle. Names and postal addresses are not detected.
"""

import logging
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.corpus import read_table
from appmarts.llm.feistel import KeyedPermutation
from appmarts.llm.personal_formats import FORMATS
from appmarts.llm.text_batches import text_udf

# Spark redacts config values in its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.appmarts.pseudonyms.secret"
INSECURE_DEFAULT_KEY = "a public key for trial runs"

# A match cannot start inside a word or in the fractional part of a number.
PII_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z\d])(?<!\d\.)(?:{})".format(
        "|".join(
            f"(?P<{pii_type}>{pattern})" for pii_type, (pattern, _) in FORMATS.items()
        )
    ),
    re.ASCII,
)

log = logging.getLogger(__name__)


def pseudonymize_text(text: str, permutation: KeyedPermutation) -> tuple[str, Counter]:
    """Return the pseudonymized text and the number of replacements per PII type."""
    parts, counts = [], Counter()
    last_end = position = 0
    while match := PII_CANDIDATE_PATTERN.search(text, position):
        _, pseudonymizer = FORMATS[match.lastgroup]
        if pseudonym := pseudonymizer(match[0], permutation):
            parts += [text[last_end : match.start()], pseudonym]
            counts[match.lastgroup] += 1
            last_end = position = match.end()
        else:
            position = match.start() + 1
    return "".join([*parts, text[last_end:]]), counts


def pseudonymize_column(text: Column, key: bytes, restore: bool = False) -> Column:
    """Return a struct of pseudonymized ``text`` and an ``n_<type>`` count per type in ``FORMATS``.

    Null input yields null text and zero counts. Numbers that fail validation are left unchanged.
    ``restore`` reverses the pseudonymization, though a day or month may gain a leading zero.
    """
    permutation = KeyedPermutation(key, -1 if restore else 1)
    count_fields = [f"n_{pii_type}" for pii_type in FORMATS]

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        results = [
            pseudonymize_text(value, permutation) if value else (None, Counter())
            for value in texts.to_pylist()
        ]
        columns = [pa.array([new_text for new_text, _ in results], pa.string())]
        columns += [
            pa.array([counts[pii_type] for _, counts in results], pa.int64())
            for pii_type in FORMATS
        ]
        return pa.StructArray.from_arrays(columns, ["text", *count_fields])

    schema = ", ".join(["text string", *(f"{name} long" for name in count_fields)])
    # Every PII format contains a digit or an @, so other texts need not be sent to Python workers.
    result = text_udf(pseudonymize_batch, schema)(F.when(text.rlike("[0-9@]"), text))
    return result.withField("text", F.coalesce(result["text"], text))


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymize ``text``, preserving all other columns and all rows, including duplicates."""
    return docs.withColumn(
        "text", pseudonymize_column(F.col("text"), key, restore)["text"]
    )


def get_secret_key(spark: SparkSession) -> bytes:
    """Read the key from ``SECRET_CONF_KEY``, or warn and fall back to the insecure default."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONF_KEY
        )
    return (key or INSECURE_DEFAULT_KEY).encode()


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and replacement counts per PII type."""
    result = pseudonymize_column(F.col("text"), get_secret_key(spark))
    docs = read_table(spark, input_dir, "documents")
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")
