"""BagMinHash signatures: equal places of two signatures estimate the weighted Jaccard similarity of two bags."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from canteiro.llm.words import mixed_bits, shingle_hashes, word_hashes

SHINGLE = 5
STEP = 0x9E3779B97F4A7C15


def bags(texts: Sequence[str | None], width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word shingles of all texts: for each distinct one its text, hash and count, in order of text and hash.

    A text of fewer words than ``width`` is one shingle; one without words has none.
    """
    words, first = word_hashes(texts)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    hashes = shingle_hashes(words, width)
    inside = owner[: len(hashes)] == owner[width - 1 :][: len(hashes)]
    owners, found = owner[: len(hashes)][inside], hashes[inside]
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        whole = [shingle_hashes(words[first[i] : first[i + 1]], int(sizes[i]))[0] for i in short]
        owners, found = np.concatenate([owners, short]), np.concatenate([found, np.array(whole, np.uint64)])
    order = np.lexsort((found, owners))
    owners, found = owners[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (found[1:] != found[:-1])
    starts = np.flatnonzero(new)
    return owners[starts], found[starts], np.diff(starts, append=len(found))


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from the bits of ``seeds``."""
    return ((mixed_bits(seeds) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def signatures(owners: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of ``size`` places for all texts; a text without shingles keeps infinity in all places.

    Each shingle has one Poisson process for each range of weights (0-1, 1-2, 2-4, 4-8
    and so on). Its points rise from 0, and each has a random place in the signature and
    a random weight in the range. Only points up to the shingle's own weight count, so
    two bags share exactly the points below the smaller weight. A signature place keeps
    its lowest point. As points rise, a process ends once it passes the height at which
    the signature is full; most end at their first point.
    """
    lowest = np.full((texts, size), np.inf)
    weight = np.bincount(owners, counts, texts)
    height = (np.log(size) + 6) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        level, low, high = 0, 0, 1
        alive = np.flatnonzero(open_texts[owners])
        while len(alive):
            _follow(lowest, owners[alive], hashes[alive], counts[alive], height, level, low, high)
            level, low, high = level + 1, high, high * 2
            alive = alive[counts[alive] > low]
        # A place is rarely left open; such texts go on to greater heights.
        open_texts &= np.isinf(lowest).any(axis=1)
        height = height * 4
    return lowest


def _follow(
    lowest: np.ndarray, owners: np.ndarray, hashes: np.ndarray, counts: np.ndarray, height: np.ndarray, level: int, low: int, high: int
) -> None:
    """Follow the processes of one range of weights and lower the signatures they reach."""
    size = lowest.shape[1]
    seeds = mixed_bits(hashes + np.uint64((level + 1) * STEP % 2**64))
    limits, at = height[owners], np.zeros(len(owners))
    while len(owners):
        at = at - np.log(uniform(seeds)) / (size * (high - low))
        near = at <= limits
        owners, counts, seeds, limits, at = (x[near] for x in (owners, counts, seeds, limits, at))
        place = (mixed_bits(seeds + np.uint64(1)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        counted = slice(None) if high == 1 else low + uniform(seeds + np.uint64(2)) * (high - low) <= counts
        np.minimum.at(lowest, (owners[counted], place[counted].astype(np.int64)), at[counted])
        seeds = mixed_bits(seeds + np.uint64(3))
