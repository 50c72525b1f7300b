"""Words of texts: splitting by one rule, and hashing all words of many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A word is a run of 0-9, A-Z, a-z and characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
# Hashing takes about 40 bytes of memory for each character hashed together.
CHARS_AT_ONCE = 1_000_000
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z in lower case; none for null."""
    return encoded(text).translate(WORD_BYTES).split() if text else []


def encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and where each text's words start (one entry more than texts).

    The hash is a polynomial in the word's bytes, computed for many texts together.
    """
    found, firsts, group, size = [], [np.zeros(1, np.int64)], [], 0
    for i, text in enumerate(texts, 1):
        group.append(text)
        size += len(text or "")
        if size >= CHARS_AT_ONCE or i == len(texts):
            hashes, first = _hashed_together(group)
            found.append(hashes)
            firsts.append(firsts[-1][-1] + first[1:])
            group, size = [], 0
    return np.concatenate([np.empty(0, np.uint64), *found]), np.concatenate(firsts)


def _hashed_together(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    parts = [encoded(t) if t else b"" for t in texts]
    joined = np.frombuffer(b" ".join(parts).translate(WORD_BYTES) + b" ", dtype=np.uint8)
    inside = joined != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends_of_texts = np.cumsum([len(p) + 1 for p in parts])
    first = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)]).astype(np.int64)
    if not len(starts):
        return np.empty(0, np.uint64), first
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    powers = np.full(int(lengths.max()) + 1, 0x9E3779B97F4A7C15, np.uint64).cumprod(dtype=np.uint64)
    return mixed_bits(np.add.reduceat(joined[inside] * powers[place], offsets)), first


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a run belongs to the place of its first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x100000001B3) + hashes[i : i + count]
    return mixed_bits(total)
