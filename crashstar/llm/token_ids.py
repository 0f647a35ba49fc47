"""Byte-pair token ids of many texts at once.

Words repeat, so a worker encodes each different stretch of text once and copies
its ids from then on. Stretches begin at a space before a visible character,
where the split pattern of the vocabularies always begins a new piece too;
encoding them one by one gives the ids of the whole text.
"""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

from crashstar.llm.text_arrays import Texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different stretches remembered before starting over.
REMEMBERED = 1_000_000

#: First bytes of characters that are surely no white space.
_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(0x00, 0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}


class Encoder:
    def __init__(self, vocabulary: bytes):
        ranks = read_ranks(vocabulary)
        self.encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.octets = np.zeros(max(ranks.values()) + 1, np.int64)
        self.octets[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, stretches: list[bytes]) -> None:
        """Encode new stretches. Those that begin at a space go through the encoder end to end, as in a text."""
        spaced = np.fromiter((s[:1] == b" " and s[1:2] != b"" and _VISIBLE[s[1]] for s in stretches), bool, len(stretches))
        order = np.concatenate([np.flatnonzero(~spaced), np.flatnonzero(spaced)])
        alone = [self.encoding.encode_ordinary(stretches[i].decode()) for i in order[: (~spaced).sum()]]
        joined = np.array(self.encoding.encode_ordinary(b"".join(stretches[i] for i in order[len(alone) :]).decode()), np.int32)
        ends = np.cumsum([len(stretches[i]) for i in order[len(alone) :]])
        until = np.searchsorted(np.cumsum(self.octets[joined]), ends, "right").astype(np.int64)
        size = np.concatenate([np.fromiter(map(len, alone), np.int64, len(alone)), np.diff(until, prepend=0)])
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array([i for x in alone for i in x], np.int32), joined])
        keys = keys[order]
        order = np.argsort(keys)
        keys, first, size = keys[order], first[order], size[order]
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.size = np.insert(self.keys, at, keys), np.insert(self.first, at, first), np.insert(self.size, at, size)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(all ids end to end, how many each text has)."""
        data = texts.data
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(texts.n, np.int64)
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        begins[texts.offsets[1:][texts.offsets[1:] > 0] - 1] = False  # the next character is another text's
        begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, one, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(keys) > REMEMBERED // 2:
            self._forget()
        for _ in range(2):
            at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
            missing = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
            if not len(missing):
                break
            if len(self.keys) + len(missing) > REMEMBERED:
                self._forget()
                missing = np.arange(len(keys))
            raw = data.tobytes()
            self._learn(keys[missing], [raw[a:b] for a, b in zip(starts[one[missing]], ends[one[missing]])])
        at = np.searchsorted(self.keys, keys)[which]
        size = self.size[at]
        ids = self.ids[np.arange(size.sum()) + np.repeat(self.first[at] - np.cumsum(size) + size, size)]
        return ids, texts.count(texts.text_of(starts), size.astype(float)).astype(np.int64)
