"""Task-local word shingle sets, with min-max hash signatures and exact intersection sizes."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from appmarts.llm.arrays import mix64, lengths_to_offsets, places, run_start_mask
from appmarts.llm.text_batches import folding_table, hash_words

PERMUTATIONS_PER_BAND = 3

_WHITESPACE_FOLDING_TABLE = folding_table(b" \t\n\v\f\r")
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding settings for near-duplicate detection.

    ``miss_rate`` is the false negative probability for a pair that is exactly ``percent`` similar.
    The probability drops sharply as similarity increases.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-7

    @property
    def bands(self) -> int:
        """The number of LSH bands required to achieve ``miss_rate``."""
        band_miss_prob = 1 - (self.percent / 100) ** (2 * PERMUTATIONS_PER_BAND)
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def holds(self, overlap, size, other_size):
        """Check whether the set sizes meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class ShingleSets:
    """The distinct shingles of each text, stored as sorted 64-bit hashes.

    Texts are lowercased (ASCII only) and tokenized on whitespace. A text shorter than
    ``shingle_words`` yields a single shingle. Null texts and texts with no words yield none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words, word_offsets = hash_words(texts, _WHITESPACE_FOLDING_TABLE)
        n_words = np.diff(word_offsets)
        padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
        words = np.insert(words, np.repeat(word_offsets[1:], padding), 0)

        n_windows = max(len(words) - shingle_words + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for index in range(shingle_words):
            hashes = hashes * 0x9E3779B97F4A7C15 + words[index : index + n_windows]
        shingle_counts = np.maximum(n_words + padding - shingle_words + 1, 0)
        text_indices, index = places(shingle_counts)
        hashes = mix64(
            hashes[lengths_to_offsets(n_words + padding)[text_indices] + index]
        )
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()

        distinct_mask = run_start_mask(hashes) | run_start_mask(text_indices)
        self.hashes = hashes[distinct_mask]
        self.owners = text_indices[distinct_mask]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.sizes)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return the minimum and maximum hash of each non-empty set under each permutation.

        Each matches between two sets with probability equal to their Jaccard similarity, so one
        pass gives two estimates (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013). The shape
        is ``(n_permutations, 2, n_sets)``. Each permutation multiplies the hashes by an odd number.
        """
        values = self.hashes.astype(np.uint32)
        starts = self.offsets[:-1][self.sizes > 0]
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        signatures = np.empty((n_permutations, 2, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, (min_hashes, max_hashes) in zip(
            multipliers, signatures, strict=True
        ):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        return signatures

    def buckets(self, bands: int) -> pa.Array:
        """Return each set's LSH bucket keys, one per signature band. Empty sets have no keys."""
        signatures = self.signatures(bands * PERMUTATIONS_PER_BAND)
        banded = signatures.reshape(
            2 * PERMUTATIONS_PER_BAND, bands, signatures.shape[-1]
        )
        keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
        for values in banded:
            keys = mix64(keys + values)
        offsets = lengths_to_offsets(np.where(self.sizes > 0, bands, 0))
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of intersection sizes between the ``left`` and ``right`` sets.

        Only shingles found in multiple sets enter the matrix product, so a set's intersection with
        itself is undercounted.
        """
        order = np.argsort(self.hashes)
        is_run_start = run_start_mask(self.hashes[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = self.owners[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared]) - 1

        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        width = max(_MATRIX_CELLS // len(self.sizes), 1)
        chunk_starts = np.flatnonzero(run_start_mask(columns // width))
        for start, end in pairwise([*chunk_starts, len(columns)]):
            incidence = np.zeros(
                (len(self.sizes), columns[end - 1] % width + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] % width] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return intersection_sizes
