"""Task-local text utilities: size-bounded Arrow batches, UTF-8 buffers and word hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from appmarts.llm.arrays import (
    mix64,
    lengths_to_offsets,
    sliding_byte_view,
    places,
    run_start_mask,
)

CHUNK_BYTES = 1 << 19
SPACE = ord(" ")


def chunk_slices(lengths: np.ndarray, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into slices whose total length is less than ``chunk_size`` plus one row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // chunk_size)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(lengths)])]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_chunks(
    batches: Iterable[pa.Array], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in chunks of about ``chunk_size`` bytes, never splitting a text."""
    for texts in batches:
        for row_slice in chunk_slices(byte_lengths(texts), chunk_size):
            yield texts[row_slice]


def text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to a text column, one chunk at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, text_chunks(batches))

    return F.arrow_udf(apply, return_type)


def concat_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the joined UTF-8 bytes and offsets."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    wrapped = pc.binary_join_element_wise(before, texts.fill_null(""), after, separator)
    offsets = lengths_to_offsets(byte_lengths(wrapped))
    return wrapped.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def folding_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    separators = set(separators)
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and each text's offset into them. Null texts have no words."""
    raw, text_offsets = concat_utf8(texts, before=" ")
    data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
    boundaries = np.flatnonzero(run_start_mask(data == SPACE))[1:]
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte blocks, shifting out any bytes past the end of the word.
    n_blocks = (lengths + 7) // 8
    word_idx, block_idx = places(n_blocks)
    excess_bits = 8 * np.maximum(8 * block_idx + 8 - lengths[word_idx], 0)
    blocks = sliding_byte_view(data, "<u8")[
        starts[word_idx] + 8 * block_idx
    ] << excess_bits.astype(np.uint64)
    salts = (64 * block_idx + excess_bits + 1).astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = np.add.reduceat(mix64(blocks + salts), lengths_to_offsets(n_blocks)[:-1])
    return hashes, np.searchsorted(starts, text_offsets)
