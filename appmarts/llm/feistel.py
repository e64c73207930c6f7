"""Keyed permutations of small finite sets, built on a Feistel network.

Implements the generalized Feistel cipher with cycle walking from Black and Rogaway,
"Ciphers with Arbitrary Finite Domains" (2002). It is not a certified FF1 implementation.
"""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class Feistel:
    """A keyed permutation of ``range(size)``. Each ``tweak`` gives an independent permutation."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._side = math.isqrt(size - 1) + 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}/{size}/".encode()
        )

    def encrypt(self, value: int) -> int:
        """Apply the permutation to ``value``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._side,
                )
            value = left * self._side + right
            if value < self.size:
                return value

    def decrypt(self, value: int) -> int:
        """Apply the inverse permutation to ``value``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._side, left
            value = left * self._side + right
            if value < self.size:
                return value

    def _noise(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(b"%d/%d" % (round_index, half))
        return int.from_bytes(state.digest(self._side.bit_length() // 8 + 16))


class KeyedPermutation:
    """Maps a value to the one ``step`` positions ahead in a keyed cyclic ordering of its domain.

    Unlike plain encryption, this avoids fixed points. A step of -1 inverts a step of 1.
    """

    def __init__(self, key: bytes, step: int = 1):
        self.key = key
        self.step = step

    def replace(self, kind: str, parts: Sequence, domains: Sequence[Sequence]) -> list:
        """Replace ``parts`` with values from their domains. Each output depends on all inputs."""
        encoded, size = 0, 1
        for part, domain in zip(parts, domains, strict=True):
            encoded += size * domain.index(part)
            size *= len(domain)
        cipher = Feistel(self.key, kind, size)
        encoded = cipher.decrypt((cipher.encrypt(encoded) + self.step) % size)
        replacements = []
        for domain in domains:
            encoded, index = divmod(encoded, len(domain))
            replacements.append(domain[index])
        return replacements
