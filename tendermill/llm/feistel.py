"""Keyed permutation of an integer range of any size, using a Feistel network with cycle walking (Black and Rogaway)."""

import hashlib
import math
from collections.abc import Callable

_ROUNDS = 10


class FeistelCycle:
    """Keyed cyclic permutation that orders an integer range into a single cycle and shifts values along it.

    Stepping along a single cycle, rather than applying the network once, avoids fixed points.
    A ``step`` of -1 is the inverse of a step of 1.
    """

    def __init__(self, key: bytes, step: int) -> None:
        self._key = hashlib.sha256(key).digest()
        self._step = step

    def _permute(self, domain: str, value: int, size: int, direction: int) -> int:
        """Apply the network forwards (1) or backwards (-1), cycle walking until the result is below ``size``."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in range(_ROUNDS)[::direction]:
                message = f"{size:x} {round_idx} {halves[1 - round_idx % 2]:x} {domain}".encode()
                digest = hashlib.shake_256(self._key + message).digest(
                    modulus.bit_length() // 8 + 16
                )
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + direction * int.from_bytes(digest)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value

    def move(
        self, domain: str, value: int, size: int, is_valid: Callable[[int], bool]
    ) -> int:
        """Map a valid value to the next valid one in the cycle over ``range(size)``. Each domain has its own cycles."""
        position = self._permute(domain, value, size, 1)
        while True:
            position = (position + self._step) % size
            candidate = self._permute(domain, position, size, -1)
            if candidate == value or is_valid(candidate):
                return candidate
