"""Circulant MinHash: signatures whose every coordinate comes from two permutations.

A shingle set is a set of places in a universe of ``2**UNIVERSE_BITS`` places.
The first permutation scatters the shingles over the places. The second one
ranks the places; shifted circularly by k places it gives coordinate k, the
lowest rank in the set. All coordinates of a shingle are thus one slice of one
table.
"""

from __future__ import annotations

import numpy as np

from crashstar.llm.text_arrays import Texts, mix, window_hashes

UNIVERSE_BITS = 20
BANDS, ROWS = 32, 4
COORDINATES = BANDS * ROWS

_ranks = np.random.default_rng(11).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
_slices = np.lib.stride_tricks.sliding_window_view(np.concatenate([_ranks, _ranks[:COORDINATES]]), COORDINATES)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) of each distinct window of ``width`` words, grouped by text.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    owner, starts, ends = texts.words()
    words = texts.hashes(starts, ends)
    at, found = window_hashes(words, owner, width)
    owners = owner[at]
    counts = texts.count(owner)
    for k in range(1, width):
        short = np.isin(owner, np.flatnonzero(counts == k))
        at, whole = window_hashes(words[short], owner[short], k)
        found, owners = np.concatenate([found, whole + np.uint64(k)]), np.concatenate([owners, owner[short][at]])
    order = np.argsort((owners.astype(np.uint64) << np.uint64(44)) | (found >> np.uint64(20)), kind="stable")
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], found[new]


def signatures(owners: np.ndarray, shingles: np.ndarray, n: int, chunk: int = 1 << 13) -> np.ndarray:
    """The signature of each of ``n`` texts; all ones for an empty set."""
    out = np.full((n, COORDINATES), 0xFFFFFFFF, np.uint32)
    places = (mix(shingles) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    for at in range(0, len(places), chunk):
        own = owners[at : at + chunk]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        lowest = np.minimum.reduceat(_slices[places[at : at + chunk]], first, axis=0)
        out[own[first]] = np.minimum(out[own[first]], lowest)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; bands of different number never share one on purpose."""
    grouped = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
    for r in range(ROWS):
        keys = mix(keys) + grouped[:, :, r]
    return mix(keys).view(np.int64)
