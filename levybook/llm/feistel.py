"""A keyed pseudorandom permutation of the integers in ``[0, size)``, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). The round function is keyed SHAKE-256.
"""

from hashlib import sha256, shake_256

_ROUNDS = 10


class FeistelPermutation:
    """A keyed cyclic permutation that maps each value to its successor in the cycle, avoiding fixed points.

    With ``inverse``, each value maps to its predecessor instead.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = sha256(key).digest()
        self._step = -1 if inverse else 1

    def __call__(self, value: int, size: int, domain: str) -> int:
        """Permute ``value`` within ``[0, size)``. Each ``domain`` and ``size`` pair has its own permutation."""
        tweak = self._key + sha256(f"{domain}:{size:x}".encode()).digest()
        position = _cycle_walk(value, size, tweak, range(_ROUNDS))
        return _cycle_walk(
            (position + self._step) % size, size, tweak, range(_ROUNDS)[::-1]
        )


def _cycle_walk(value: int, size: int, tweak: bytes, rounds: range) -> int:
    """Apply the Feistel rounds until the result is below ``size``. Reversing ``rounds`` gives the inverse."""
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    half_bytes = (half_bits + 7) // 8
    mask = (1 << half_bits) - 1
    while True:
        halves = [value >> half_bits, value & mask]
        for round_no in rounds:
            digest = shake_256(
                tweak
                + bytes([round_no])
                + halves[1 - round_no % 2].to_bytes(half_bytes)
            ).digest(half_bytes)
            halves[round_no % 2] ^= int.from_bytes(digest) & mask
        value = halves[0] << half_bits | halves[1]
        if value < size:
            return value
