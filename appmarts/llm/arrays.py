"""Numpy helpers for work inside a task.

Many short sequences are held as one flat array and ``offsets``, as in Arrow: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of sequences with these lengths: its sequence, and its index in there."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view that reads one ``dtype`` value at every byte of ``data`` where it fits."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
