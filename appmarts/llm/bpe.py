"""Byte-level BPE encoding and decoding, with the same IDs as tiktoken's ``encode_ordinary``.

Each partition streams its texts through its own ``Codec``, so no shuffle is needed. The vocabulary,
whose size is fixed by its rank file, is serialized with the tasks.
"""

import os
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.bpe_codec import TOKENS_PER_QUERY, Codec, Vocabulary
from appmarts.llm.bpe_words import SPLIT_PATTERN
from appmarts.llm.corpus import read_table
from appmarts.llm.expressions import joined_sha256
from appmarts.llm.text_batches import chunk_slices, text_chunks

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

BATCH_BYTES = 1 << 20


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_rank_file(os.path.join(vocab_dir, RANK_FILE), SPLIT_PATTERN)


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token IDs, treating null as empty and special tokens as ordinary text."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            yield from map(codec.encode, text_chunks(batches, BATCH_BYTES))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes, treating null as empty. An unknown ID fails the job."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            for id_lists in batches:
                lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                for chunk in chunk_slices(lengths, TOKENS_PER_QUERY):
                    yield codec.decode(id_lists[chunk])

    return F.arrow_udf(decode, "binary")(ids)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, its ``token_ids`` and the bytes ``decoded`` from them.

    Null and empty texts produce empty IDs and bytes. Duplicate rows are preserved, and other
    columns are ignored.
    """

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            for ids in map(codec.encode, text_chunks(batches, BATCH_BYTES)):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["token_ids", "decoded"]
                )

    result = F.arrow_udf(round_trip, "token_ids array<int>, decoded binary")("text")
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's token count and digests of its token IDs and decoded bytes."""
    docs = read_table(spark, input_dir, "documents")
    return encode_and_decode(docs, load_vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        joined_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
