"""Words of a text as bytes, and their 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Upper-case ASCII letters in lower case; all other bytes as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: As LOWER, with every ASCII byte that is neither letter nor digit turned into a space.
ALPHANUMERIC = bytes(
    LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def split_words(text: str | None, table: bytes = LOWER) -> list[bytes]:
    """Words of ``text`` between ASCII white space, after mapping its UTF-8 bytes by ``table``."""
    return text.encode("utf-8", "surrogatepass").translate(table).split() if text else []


class BoundedCache(dict):
    """Values by key, made on first use by ``make`` and forgotten together once there are ``most``.

    Worker processes keep what they took for it, so many rare words must not add up.
    """

    def __init__(self, make, most: int = 150_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


def word_hashes(words: list[bytes], cache: BoundedCache) -> np.ndarray:
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def hash_cache() -> BoundedCache:
    return BoundedCache(xxhash.xxh64_intdigest)
