"""Keyed permutations over arbitrary finite domains (Black and Rogaway 2002)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from hashlib import shake_256

_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A Feistel network with a secret ``key``. Set ``backwards`` for the inverse permutation."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def _mix(self, tweak: str, round_index: int, half: int, radix: int) -> int:
        message = b"%d:%b%b:%d:%x" % (
            len(self.key),
            self.key,
            tweak.encode(),
            round_index,
            half,
        )
        return int.from_bytes(shake_256(message).digest(radix.bit_length() // 8 + 16))

    def _network(self, tweak: str, number: int, radix: int) -> int:
        """Apply the Feistel rounds to a two-digit number in base ``radix``."""
        left, right = divmod(number, radix)
        if self.backwards:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._mix(tweak, round_index, left, radix)
                ) % radix, left
        else:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._mix(tweak, round_index, right, radix)) % radix,
                )
        return left * radix + right

    def of_number(
        self,
        domain: str,
        number: int,
        size: int,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute the valid numbers below ``size``, using a separate permutation per ``domain``.

        Cycle walking reapplies the network until the result is in range and satisfies
        ``is_valid``, which keeps the mapping bijective.
        """
        if not (0 <= number < size and is_valid(number)):
            raise ValueError(f"the value lies outside the domain {domain}")
        while True:
            number = self._network(
                f"{domain}:{size:x}", number, math.isqrt(size - 1) + 1
            )
            if number < size and is_valid(number):
                return number

    def of_symbols(
        self,
        domain: str,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Permute the valid sequences that take one symbol from each of the ``alphabets``."""

        def decode_symbols(number: int) -> list:
            decoded = []
            for alphabet in reversed(alphabets):
                number, digit = divmod(number, len(alphabet))
                decoded.append(alphabet[digit])
            return decoded[::-1]

        number, size = 0, math.prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        return decode_symbols(
            self.of_number(domain, number, size, lambda n: is_valid(decode_symbols(n)))
        )
