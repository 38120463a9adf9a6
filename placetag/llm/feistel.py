"""Keyed permutations of finite sets, using a Feistel network and cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002.
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

FEISTEL_ROUNDS = 12


@dataclass(frozen=True)
class Feistel:
    """A family of permutations under one secret key, indexed by a tweak. Set ``reverse`` to apply their inverses."""

    key: bytes = field(repr=False)
    reverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to its permuted value in ``range(domain_size)``."""
        if not 0 <= value < domain_size:
            raise ValueError("The value lies outside the range to permute")
        modulus = math.isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        subkey = hmac.digest(self.key, f"{domain_size:x}:{tweak}".encode(), "sha256")

        def round_function(round_index: int, half: int) -> int:
            hasher = hashlib.shake_256(
                subkey + bytes([round_index]) + half.to_bytes(num_bytes, "big")
            )
            return int.from_bytes(hasher.digest(num_bytes + 16), "big")

        # Cycle walking: the network permutes a superset of the domain, so iterating always returns to the domain.
        while True:
            left, right = divmod(value, modulus)
            if self.reverse:
                for round_index in reversed(range(FEISTEL_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(FEISTEL_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a whole record within the Cartesian product of its field domains."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
