"""Hashed character n-grams of whole texts as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters handled at once; a longer text is read in overlapping stretches.
STRETCH = 1 << 20
ODD = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1, 0x2545F491)


def stretches(texts: list[str | None], overlap: int) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (text index, lower-case stretch) of about STRETCH characters.

    Stretches of one text share ``overlap`` characters, so that each n-gram of
    overlap + 1 characters lies in exactly one of them.
    """
    owners: list[int] = []
    parts: list[str] = []
    held = 0
    for owner, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for begin in range(0, max(1, len(text) - overlap), STRETCH):
            part = text[begin : begin + STRETCH + overlap]
            owners.append(owner)
            parts.append(part)
            held += len(part)
            if held >= STRETCH:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def hashed_ngrams(parts: list[str], sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each part ends, and per n-gram size the bucket of the n-gram that begins at each character.

    Buckets lie below 2 ** bits; n-grams that would leave their part get the extra bucket 2 ** bits.
    """
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    space = codes == 32
    for other in (9, 10, 13, 160):
        space |= codes == other
    codes = np.where(space, np.uint32(32), codes)
    found = []
    for size in sizes:
        mixed = np.full(len(codes), size, np.uint32)
        for k in range(size):
            stop = max(0, len(codes) - k)
            mixed[:stop] = (mixed[:stop] ^ codes[k:]) * np.uint32(ODD[k % len(ODD)])
            mixed[:stop] ^= mixed[:stop] >> np.uint32(15)
        buckets = mixed >> np.uint32(32 - bits)
        for k in range(1, size):
            buckets[np.maximum(ends - k, 0)] = 1 << bits
        found.append(buckets)
    return ends, found
