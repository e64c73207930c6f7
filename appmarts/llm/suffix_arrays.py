"""Task-local sampled suffix arrays and a tiered index for duplicate substring detection.

A *window* is a substring of the minimum duplicate length. Every window has an *anchor*, a position
inside it determined only by its bytes, and only suffixes starting at anchors are indexed
(Grabowski and Raniszewski, "Sampled Suffix Array with Minimizers", 2017). Identical windows
therefore produce suffixes with a long common prefix, their *key*, which are adjacent once sorted.

About fifteen consecutive 50-byte windows share an anchor. An array entry stores only the bytes of
those windows: the suffix, truncated at the end of the last window, and the bytes before the anchor
in the first. An array can therefore be partitioned by key and searched without the source texts.
In periodic text, such as a long run of spaces, one entry represents a chain of identical
overlapping entries.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from appmarts.llm.arrays import mix64, sliding_byte_view, run_start_mask

SPAN = np.dtype([("doc_id", "i8"), ("version", "i4"), ("start", "i4"), ("end", "i4")])

_SIGN = np.uint64(1 << 63)


class EntryLayout:
    """Record layout and builder of suffix array entries for windows of ``length`` bytes."""

    def __init__(self, length: int):
        if not 16 <= length <= 255:
            raise ValueError("the window length must be from 16 to 255 bytes")
        self.length = length
        # Maximum offset of an anchor from the start of its windows.
        self.reach = (length - 8) // 2
        self.key_length = length - self.reach
        # Bytewise comparison sorts entries by suffix, breaking ties by document.
        self.entry = np.dtype(
            [
                ("suffix", "u1", length),
                ("before", "u1", self.reach),
                ("n_before", "u1"),
                ("n_suffix", "u1"),
                ("doc", ">u8"),
                ("version", "i4"),
                ("anchor", ">i4"),
                ("chain_length", "i4"),
            ]
        )
        self.content_length = self.entry.fields["doc"][1]

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of each window using mod-minimizers (Groot Koerkamp and Pibiri).

        The anchor's offset is that of the window's smallest n-gram hash, modulo ``reach + 1``.
        """
        n_candidates = self.reach + 1
        gram_bytes = self.length - 2 * n_candidates + 1
        grams = sliding_byte_view(np.append(data, np.zeros(8, np.uint8)), "<u8")
        anchors = np.empty(max(len(data) - self.length + 1, 0), np.int32)
        # Process cache-sized blocks, packing a 16-bit hash and its position into one integer.
        index = np.arange(1 << 16, dtype=np.uint32)
        step = len(index) - 2 * n_candidates
        for start in range(0, len(anchors), step):
            count = min(step, len(anchors) - start)
            block = grams[start : start + count + 2 * n_candidates - 1] << (
                64 - 8 * gram_bytes
            )
            minima = (block * 0x9E3779B97F4A7C15 >> 48).astype(np.uint32) << 16 | index[
                : len(block)
            ]
            covered = 1
            while (shift := min(covered, 2 * n_candidates - covered)) > 0:
                minima = np.minimum(minima[:-shift], minima[shift:])
                covered = covered + shift
            min_offsets = (minima & 0xFFFF) - index[:count]
            anchor_offsets = np.minimum(min_offsets, min_offsets - n_candidates)
            anchors[start : start + count] = start + index[:count] + anchor_offsets
        return anchors

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find runs of consecutive windows that share an anchor within one text.

        Returns four rows: text index, first window position, last window position and anchor.
        """
        anchors = self.anchors(data)
        ends = offsets[1:] - self.length + 1
        boundaries = np.concatenate([offsets, ends[ends > offsets[:-1]]])
        is_run_start = run_start_mask(anchors)
        is_run_start[boundaries[boundaries < len(is_run_start)]] = True
        first = np.flatnonzero(is_run_start)
        last = np.append(first, len(anchors))[1:] - 1
        text_idx = np.searchsorted(offsets, first, side="right") - 1
        runs = np.stack([text_idx, first, last, anchors[first]], dtype=np.int32)
        return runs.compress(first < ends[text_idx], axis=1)

    def entries(
        self,
        data: np.ndarray,
        doc_offsets: np.ndarray,
        runs: np.ndarray,
        doc_ids: np.ndarray,
        versions: np.ndarray,
    ) -> np.ndarray:
        """Build unsorted entries, one per run of windows. Bytes outside a run are zeroed.

        For each text, ``doc_offsets`` gives the position in ``data`` where its document would begin.
        """
        text_idx, first, last, anchor = runs
        n_before = anchor - first
        n_suffix = last + self.length - anchor
        padded = np.pad(data, (self.reach, self.length))
        context = sliding_window_view(padded, self.reach + self.length)[anchor]
        masks = np.tri(self.length + 1, self.length, -1, dtype=np.uint8)

        entries = np.zeros(len(anchor), self.entry)
        entries["suffix"] = context[:, self.reach :] * masks[n_suffix]
        entries["before"] = (
            context[:, : self.reach] * masks[:, self.reach - 1 :: -1][n_before]
        )
        entries["n_before"], entries["n_suffix"] = n_before, n_suffix
        entries["doc"] = doc_ids.view(np.uint64)[text_idx] ^ _SIGN
        entries["version"], entries["anchor"] = (
            versions[text_idx],
            anchor - doc_offsets[text_idx],
        )
        return entries

    def suffix_array(self, *parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort entries, or merge sorted arrays, removing entries also found in an earlier document.

        Returns the deduplicated suffix array and the removed duplicates.
        """
        strings = np.concatenate([_prefixes(part) for part in parts])
        kind = "stable" if len(parts) > 1 else "quicksort"
        entries = self._chained(
            strings.take(np.argsort(strings, kind=kind)).view(self.entry)
        )
        is_duplicate = _occurs_in_earlier_doc(
            _prefixes(entries, self.content_length), entries["doc"]
        )
        return entries.compress(~is_duplicate), entries.compress(is_duplicate)

    def _chained(self, entries: np.ndarray) -> np.ndarray:
        """Merge identical sorted entries that are at most one window length apart into chains."""
        last_anchors = entries["anchor"] + entries["chain_length"]
        is_chain_start = run_start_mask(
            _prefixes(entries, self.entry.fields["anchor"][1])
        )
        is_chain_start[1:] |= entries["anchor"][1:] - last_anchors[:-1] > self.length
        if is_chain_start.all():
            return entries
        chains = entries.compress(is_chain_start)
        chain_starts = np.flatnonzero(is_chain_start)
        chains["chain_length"] = (
            np.maximum.reduceat(last_anchors, chain_starts) - chains["anchor"]
        )
        return chains


class TieredSuffixIndex:
    """Suffix arrays in levels of decreasing size, using Bentley and Saxe's logarithmic method.

    A new array is checked against every level and then added as the smallest one. Levels of the
    same size class are merged, so each entry is moved a logarithmic number of times. Duplicates are
    removed as they are found, so a passage uses the same memory however often it occurs.
    """

    def __init__(self, layout: EntryLayout):
        self.layout = layout
        self.levels: list[np.ndarray] = []

    def add(self, array: np.ndarray) -> Iterator[np.ndarray]:
        """Add a batch's suffix array to the index and yield the duplicate entries found."""
        width = self.layout.content_length
        for level in self.levels:
            # Both arrays are sorted, so the search makes a single forward pass over the level.
            predecessors = level.take(
                np.searchsorted(_prefixes(level), _prefixes(array)) - 1
            )
            is_duplicate = _prefixes(predecessors, width) == _prefixes(array, width)
            is_duplicate &= predecessors["doc"] < array["doc"]
            yield array.compress(is_duplicate)
            array = array.compress(~is_duplicate)
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(array).bit_length()
        ):
            array, duplicates = self.layout.suffix_array(self.levels.pop(), array)
            yield duplicates
        if len(array):
            self.levels.append(array)

    def finish(self) -> Iterator[np.ndarray]:
        """Merge all levels and yield the remaining duplicates."""
        if self.levels:
            array, duplicates = self.layout.suffix_array(*self.levels)
            self.levels = [array]
            yield duplicates
            yield self._partial_repeats(array)

    def _partial_repeats(self, array: np.ndarray) -> np.ndarray:
        """Find duplicate windows among entries that share a key but differ in other bytes.

        This happens at both ends of a duplicated passage. Matching entries are returned with their
        lengths trimmed to the duplicate windows.
        """
        length = self.layout.length
        reach = self.layout.reach
        is_group_start = run_start_mask(_prefixes(array, self.layout.key_length))
        has_shared_key = ~(is_group_start & np.roll(is_group_start, -1))
        entries = array.compress(has_shared_key)
        group_ids = (
            np.cumsum(is_group_start[has_shared_key])
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        context = np.hstack([entries["before"], entries["suffix"][:, -reach:]])
        doc_ids = entries["doc"].astype(np.uint64)

        match_lengths = np.zeros((2, len(entries)), np.uint8)
        for offset in range(reach + 1):
            has_window = (entries["n_before"] >= offset) & (
                entries["n_suffix"] >= length - offset
            )
            rows = np.flatnonzero(has_window)
            windows = np.hstack(
                [group_ids[rows], context[rows, reach - offset : 2 * reach - offset]]
            )
            windows = windows.view(f"S{4 + reach}").ravel()
            order = np.argsort(windows, kind="stable")
            duplicates = rows[order][
                _occurs_in_earlier_doc(windows[order], doc_ids[rows[order]])
            ]
            match_lengths[0, duplicates] = offset
            match_lengths[1, duplicates] = np.maximum(
                match_lengths[1, duplicates], length - offset
            )
        entries["n_before"], entries["n_suffix"] = match_lengths
        return entries.compress(match_lengths[1] > 0)


def spans_of(entries: np.ndarray) -> np.ndarray:
    """Return the byte span of each entry within its document."""
    spans = np.empty(len(entries), SPAN)
    spans["doc_id"] = (entries["doc"] ^ _SIGN).view(np.int64)
    spans["version"] = entries["version"]
    spans["start"] = entries["anchor"] - entries["n_before"]
    spans["end"] = entries["anchor"] + entries["chain_length"] + entries["n_suffix"]
    return spans


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes (at least 8) at each start position."""
    grams = sliding_byte_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes + grams[starts + offset])
    return hashes


def _prefixes(entries: np.ndarray, length: int | None = None) -> np.ndarray:
    """Return a string view of the first ``length`` bytes of each entry (all bytes by default)."""
    size = entries.dtype.itemsize
    return np.ndarray(
        len(entries), f"S{length or size}", entries.view(np.uint8), strides=(size,)
    )


def _occurs_in_earlier_doc(
    sorted_strings: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the sorted strings that also occur in a document with a smaller ID."""
    is_start = run_start_mask(sorted_strings)
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
    )
