"""SimHash of word shingles, as a plain function over Arrow batches of texts."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
_HASH_BLOCK = 1 << 16


def shingle_hashes(text: str | None, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every word shingle (repeats included) of a text, A-Z lower-cased.

    Words are runs of anything but ASCII white space.  A text with fewer words
    than a shingle gives one shingle of all its words; one without words, none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - k + 1)


def simhash(text: str | None, words_per_shingle: int) -> int:
    """64-bit fingerprint: a bit is 1 if set in over half of the shingle hashes."""
    hashes = shingle_hashes(text, words_per_shingle)
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASH_BLOCK):
        block = hashes[at:at + _HASH_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])
