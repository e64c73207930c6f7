"""Positional index of rare words in license templates, used for matching within a task."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from appmarts.llm.arrays import lengths_to_offsets
from appmarts.llm.license_templates import Template
from appmarts.llm.text_batches import folding_table, hash_words

# Number of words indexed per template, chosen from its key phrases by highest IDF.
RARE_WORDS = 3
# Maximum distance, in words, between a word and its expected position in the template.
SLACK = 8

MATCH_TYPE = (
    "struct<template: int, label: string, start: long, end: long, score: double>"
)

_PUNCTUATION_FOLDING_TABLE = folding_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class LicenseVocabulary:
    """Maps template words to IDs. A word is a run of digits, letters and non-ASCII characters."""

    def __init__(self, templates: Sequence[Template]):
        texts = pa.array([template.text for template in templates], pa.string())
        self.hashes = np.unique(hash_words(texts, _PUNCTUATION_FOLDING_TABLE)[0])

    def __len__(self) -> int:
        return len(self.hashes)

    def find(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each vocabulary match's word ID, text index and position, plus words per text."""
        hashes, offsets = hash_words(texts, _PUNCTUATION_FOLDING_TABLE)
        word_ids = np.searchsorted(self.hashes, hashes)
        match_indices = np.flatnonzero(
            self.hashes.take(word_ids, mode="clip") == hashes
        )
        text_ids = np.searchsorted(offsets, match_indices, side="right") - 1
        return (
            word_ids[match_indices],
            text_ids,
            match_indices - offsets[text_ids],
            np.diff(offsets),
        )


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as word IDs. ``rare`` and ``phrases`` are positions in ``words``."""

    number: int
    min_coverage: float
    words: np.ndarray
    rare: list[int]
    phrases: list[range]


class LicenseIndex:
    """Inverted index of templates, keyed by each template's rarest required word.

    All the rare words are required, so filtering on them never misses a match. IDF affects only
    the number of candidate positions to verify and the coverage weights.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: LicenseVocabulary,
        idf: np.ndarray,
    ):
        self.vocabulary = vocabulary
        self.idf = idf
        self.labels = pa.array([template.label for template in templates])
        self.postings: dict[int, list[_IndexedTemplate]] = defaultdict(list)
        self.longest = 0
        for template_id, template in enumerate(templates):
            words, _, _, lengths = vocabulary.find(
                pa.array(re.split(r"[\[\]]", template.text))
            )
            offsets = lengths_to_offsets(lengths)
            phrases = [
                range(start, end)
                for start, end in zip(offsets[1::2], offsets[2::2])
                if start < end
            ]
            if not phrases:
                raise ValueError(f"a template of {template.label} has no key phrase")
            by_idf = sorted(
                (p for phrase in phrases for p in phrase), key=lambda p: -idf[words[p]]
            )
            entry = _IndexedTemplate(
                template_id, template.min_coverage, words, by_idf[:RARE_WORDS], phrases
            )
            self.postings[words[by_idf[0]]].append(entry)
            self.longest = max(self.longest, len(words))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text of ``n_words`` and ``matches``, sorted by start and template."""
        words, text_ids, positions, n_words = self.vocabulary.find(texts)
        # Assign global positions, padding between texts so a match cannot span two of them.
        padding = self.longest + SLACK
        text_offsets = lengths_to_offsets(n_words + padding) + padding
        occurrences = _Occurrences(
            words, text_offsets[text_ids] + positions, text_offsets[-1]
        )

        match_batches = [
            (np.empty(0, np.int32), *[np.empty(0, np.int64)] * 3, np.empty(0))
        ]
        for word in np.flatnonzero(np.bincount(words)):
            for entry in self.postings.get(word, ()):
                starts, scores = self._matches(entry, occurrences)
                text_id = (
                    np.searchsorted(text_offsets, starts + entry.rare[0], side="right")
                    - 1
                )
                start = starts - text_offsets[text_id]
                end = np.minimum(start + len(entry.words), n_words[text_id])
                template_ids = np.full(len(starts), entry.number, np.int32)
                match_batches.append(
                    (template_ids, text_id, np.maximum(start, 0), end, scores)
                )

        template_id, text_id, start, end, score = map(
            np.concatenate, zip(*match_batches, strict=True)
        )
        matches = pa.StructArray.from_arrays(
            [template_id, self.labels.take(template_id), start, end, score],
            ["template", "label", "start", "end", "score"],
        ).take(np.lexsort((template_id, start, text_id)))
        match_offsets = lengths_to_offsets(np.bincount(text_id, minlength=len(texts)))
        columns = [n_words, pa.ListArray.from_arrays(match_offsets, matches)]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])

    def _matches(
        self, entry: _IndexedTemplate, occurrences: "_Occurrences"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the template's implied start position and coverage for each match."""
        rarest_position, *other_positions = entry.rare
        starts = occurrences.places(entry.words[rarest_position]) - rarest_position
        for position in other_positions:
            starts = starts[
                occurrences.near(entry.words[position], starts + position, SLACK)
            ]
        if not len(starts):
            return starts, np.empty(0)

        for phrase in entry.phrases:
            phrase_starts = occurrences.in_a_row(entry.words[phrase])
            slack = 0 if rarest_position in phrase else SLACK
            starts = starts[
                _has_value_within(phrase_starts, starts + phrase.start, slack)
            ]
        missing_weight = sum(
            self.idf[word] * ~occurrences.near(word, starts + position, SLACK)
            for position, word in enumerate(entry.words)
        )
        coverage = 1 - missing_weight / self.idf[entry.words].sum()
        return (
            starts[coverage >= entry.min_coverage],
            coverage[coverage >= entry.min_coverage],
        )


class _Occurrences:
    """Global positions of license words within ``range(length)``, sorted by word ID."""

    def __init__(self, words: np.ndarray, positions: np.ndarray, length: int):
        self.length = length
        self.keys = np.sort(words * length + positions)

    def places(self, word: int) -> np.ndarray:
        start, end = np.searchsorted(
            self.keys, [word * self.length, (word + 1) * self.length]
        )
        return self.keys[start:end] - word * self.length

    def near(self, word: int, positions: np.ndarray, slack: int) -> np.ndarray:
        return _has_value_within(self.keys, word * self.length + positions, slack)

    def in_a_row(self, words: np.ndarray) -> np.ndarray:
        starts = self.places(words[0])
        for offset, word in enumerate(words[1:], 1):
            starts = starts[self.near(word, starts + offset, 0)]
        return starts


def _has_value_within(
    sorted_values: np.ndarray, targets: np.ndarray, slack: int
) -> np.ndarray:
    """For each target, check whether ``sorted_values`` has a value within ``slack`` of it."""
    return np.searchsorted(sorted_values, targets - slack) < np.searchsorted(
        sorted_values, targets + slack + 1
    )
