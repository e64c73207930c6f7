"""Per-partition byte-level BPE codec, implemented as embedded DuckDB queries."""

import base64
from collections.abc import Callable, Iterable
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from appmarts.llm.arrays import lengths_to_offsets, places
from appmarts.llm.bpe_words import WordSplitter
from appmarts.llm.text_batches import byte_lengths, chunk_slices, concat_utf8

ID_LIST = pa.list_(pa.int32())

# Each merge costs one recursion step, so words longer than this are encoded in windows.
WINDOW_BYTES = 64

# These limits keep each Python worker at about 300 MB, including libraries.
TOKENS_PER_QUERY = 100_000
REMEMBERED_BYTES = 16 << 20

# One row per token, with its position and the next token. Each step finds every word's leftmost
# lowest-rank pair, drops the pair's left row and assigns the merged token to the right row. A word
# with no mergeable pair is emitted once more with ``settled`` set, then exits the recursion.
MERGE_WORDS_SQL = """
WITH RECURSIVE steps(word, pos, token, next_token, settled) AS (
    SELECT word, pos, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT word,
           if(pos > best_pos, pos - 1, pos),
           if(pos = best_pos + 1, best_token, token),
           if(pos = best_pos - 1, best_token, next_token),
           best_pos IS NULL
    FROM steps
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS best_token, (best & 4294967295)::INTEGER AS best_pos
        FROM (
            SELECT word, min(merged * 4294967296 + pos) AS best
            FROM steps JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND pos IS DISTINCT FROM best_pos
)
SELECT word, token FROM steps WHERE settled ORDER BY word, pos
"""

DECODE_SQL = """
SELECT doc, unhex(string_agg(hex, '' ORDER BY pos)), count(*) = count(hex)
FROM encoded LEFT JOIN tokens USING (token)
GROUP BY doc
"""


class Vocabulary:
    """BPE token ranks and the pre-tokenization pattern. A token's ID is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.pattern = pattern
        self.split = WordSplitter(pattern)
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        columns = np.array(merge_rules, np.int32).reshape(-1, 3).T
        self.merges = pa.table(list(columns), ["token", "next_token", "merged"])
        ids = pa.array(ranks.values(), pa.int32())
        self.tokens = pa.table({"token": ids, "hex": [token.hex() for token in ranks]})

    @classmethod
    def from_rank_file(cls, path: str, pattern: str) -> "Vocabulary":
        """Load a local file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class WordTokenCache:
    """Cache of token IDs by word, limited to about ``REMEMBERED_BYTES``.

    Vocabulary tokens are pinned: a word that is itself a token is never split, even if merges would
    not produce it. When full, the cache evicts other words with no hits since the last eviction.
    """

    def __init__(self, ranks: dict[bytes, int]):
        ids = pa.ListArray.from_arrays(
            range(len(ranks) + 1), pa.array(ranks.values(), pa.int32())
        )
        self._known = pa.record_batch(
            {"word": pa.array(ranks.keys(), pa.binary()), "ids": ids}
        )
        self._n_tokens = len(ranks)
        self._wanted = np.ones(len(ranks), bool)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token IDs for distinct ``words``, calling ``encode`` on cache misses."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = self._known.filter(self._wanted)
            self._wanted = np.arange(len(self._known)) < self._n_tokens

        # Building the hash table on the small batch is cheaper than building it on the whole cache.
        matches = pc.index_in(self._known["word"], value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        self._wanted[cache_indices[~is_miss]] = True

        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(new_words))
        new_entries = pa.record_batch(
            [new_words, encode(new_words)], schema=self._known.schema
        )
        self._known = pa.concat_batches([self._known, new_entries])
        self._wanted = np.append(self._wanted, np.zeros(len(new_words), bool))
        return self._known["ids"].take(cache_indices)


class Codec:
    """Batch BPE encoder and decoder. Each distinct word is encoded once and cached."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._sizes = {rank: len(token) for token, rank in vocabulary.ranks.items()}
        self._memory = WordTokenCache(vocabulary.ranks)
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary.merges).create("merges")
        self._db.from_arrow(vocabulary.tokens).create("tokens")

    def close(self) -> None:
        """Close the DuckDB connection."""
        self._db.close()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs, treating null as empty."""
        word_lists = self.vocabulary.split(texts)
        words = word_lists.values.dictionary_encode()
        ids = self._memory.look_up(words.dictionary, self._encode_words).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode ID lists to bytes, treating null as empty. Raise ``ValueError`` on unknown IDs."""
        ids = id_lists.flatten()
        doc_indices, positions = places(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        rows = pa.table(
            {"doc": doc_indices, "pos": positions.astype(np.int32), "token": ids}
        )
        parts = [[] for _ in range(len(id_lists))]
        for start in range(0, len(rows), TOKENS_PER_QUERY):
            self._db.register("encoded", rows.slice(start, TOKENS_PER_QUERY))
            for doc_index, part, all_in_vocab in self._db.execute(
                DECODE_SQL
            ).fetchall():
                if not all_in_vocab:
                    raise ValueError("a token id is not in the vocabulary")
                parts[doc_index].append(part)
        return pa.array(map(b"".join, parts), pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_long = byte_lengths(words) > WINDOW_BYTES
        long_words = words.filter(is_long).to_pylist()
        ids_by_window = self._merge_windows(
            word[start : start + WINDOW_BYTES]
            for word in long_words
            for start in _window_starts(word)
        )
        long_word_ids = pa.array(
            [self._splice(word, ids_by_window) for word in long_words], ID_LIST
        )
        combined_ids = pa.concat_arrays(
            [self._merge(words.filter(~is_long)), long_word_ids]
        )
        return combined_ids.take(np.argsort(np.argsort(is_long, kind="stable")))

    def _merge(self, strings: pa.Array) -> pa.Array:
        """Apply BPE merges until no mergeable pair remains and return each string's token IDs."""
        parts = [pa.array([], ID_LIST)]
        for chunk in chunk_slices(byte_lengths(strings), TOKENS_PER_QUERY):
            raw, offsets = concat_utf8(strings[chunk])
            word, pos = (part.astype(np.int32) for part in places(np.diff(offsets)))
            token = self.vocabulary.byte_tokens[np.frombuffer(raw, np.uint8)]
            next_token = pa.array(np.roll(token, -1), mask=np.roll(pos, -1) == 0)
            rows = pa.table(
                {"word": word, "pos": pos, "token": token, "next_token": next_token}
            )
            result = (
                self._db.register("word_bytes", rows)
                .execute(MERGE_WORDS_SQL)
                .fetchnumpy()
            )
            lengths = np.bincount(result["word"], minlength=len(offsets) - 1)
            parts.append(
                pa.ListArray.from_arrays(lengths_to_offsets(lengths), result["token"])
            )
        return pa.concat_arrays(parts)

    def _merge_windows(self, windows: Iterable[bytes]) -> dict[bytes, list[int]]:
        unique_windows = list(set(windows))
        id_lists = self._merge(pa.array(unique_windows, pa.binary()))
        return dict(zip(unique_windows, id_lists.to_pylist(), strict=True))

    def _splice(self, word: bytes, ids_by_window: dict[bytes, list[int]]) -> list[int]:
        """Encode a long word by splicing the encodings of its overlapping windows.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every
        adjacent pair. Two encodings can therefore be spliced at any token they share at the same
        offset. If there is none, the window is re-encoded from successively earlier token starts.
        """
        tokens = self._placed(0, ids_by_window[word[:WINDOW_BYTES]])
        for start in _window_starts(word)[1:]:
            end, lookback = start + WINDOW_BYTES, 1
            while True:
                if (window := word[start:end]) not in ids_by_window:
                    ids_by_window |= self._merge_windows([window])
                window_tokens = self._placed(start, ids_by_window[window])
                overlap = set(tokens[-len(window) :]).intersection(window_tokens)
                if overlap or start == 0:
                    break
                lookback = min(2 * lookback, len(tokens))
                start, _ = tokens[-lookback]
            splice_point = min(overlap, default=window_tokens[0])
            while tokens and tokens[-1][0] >= splice_point[0]:
                tokens.pop()
            tokens += window_tokens[window_tokens.index(splice_point) :]
        return [token for _, token in tokens]

    def _placed(self, start: int, ids: list[int]) -> list[tuple[int, int]]:
        """Return (byte offset, token ID) pairs, with offsets beginning at ``start``."""
        return list(
            zip(accumulate((self._sizes[i] for i in ids[:-1]), initial=start), ids)
        )


def _window_starts(word: bytes) -> range:
    stride = WINDOW_BYTES * 3 // 4
    return range(0, max(len(word) - WINDOW_BYTES, 0) + stride, stride)
