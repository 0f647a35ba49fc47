"""A Bloom filter over 64-bit keys, built by many tasks and broadcast.

The bits are cut into segments. The low half of a key names its segment and all
its bits lie there, so each segment is built by one task from its own keys, and
only finished segments travel. (The high half won't do: keys that are the lowest
of several hashes have few different ones.) The number of segments follows the
number of keys up to a limit; beyond it more keys raise the share of false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.llm.lineage import cut
from crashstar.llm.text_arrays import mix

SEGMENT_BITS = 22
PROBES = 3
BITS_PER_KEY = 12
#: 128 MB.
MOST_SEGMENTS = 256


def _places(keys: np.ndarray) -> Iterator[np.ndarray]:
    """The places of each key within its segment, one array per probe."""
    step = mix(keys)
    for k in range(PROBES):
        yield (mix(step + np.uint64(k)) >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


class BloomFilter:
    """``segments``: one row of packed bits for each segment."""

    def __init__(self, segments: np.ndarray):
        self.segments = segments
        self.flat = segments.reshape(-1)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys never added."""
        low = keys & np.uint64(0xFFFFFFFF)
        base = ((low * np.uint64(len(self.segments))) >> np.uint64(32)).astype(np.int64) << (SEGMENT_BITS - 3)
        found = np.ones(len(keys), bool)
        for place in _places(keys):
            found &= (self.flat[base + (place >> 3)] >> (place & 7).astype(np.uint8)) & 1 == 1
        return found


def set_bits(segment: np.ndarray, keys: np.ndarray) -> None:
    """Add keys to one unpacked segment of ``2**SEGMENT_BITS`` flags."""
    for place in _places(keys):
        segment[place] = True


def build_segments(keys: DataFrame, column: str, segments: int) -> DataFrame:
    """(segment, bits) of a filter over a long column; segments without keys have no row. Null keys are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for b in batches:
            found = b.column("key").to_numpy().view(np.uint64)
            segment = b.column("segment").to_numpy()
            order = np.argsort(segment, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(segment[order])) + 1):
                if len(some):
                    set_bits(own.setdefault(int(segment[some[0]]), np.zeros(1 << SEGMENT_BITS, bool)), found[some])
        for segment, flags in own.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment]), "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    routed = keys.where(F.col(column).isNotNull()).selectExpr(f"`{column}` AS key", f"shiftright((`{column}` & 4294967295L) * {segments}L, 32) AS segment")
    return cut(routed.repartition("segment").mapInArrow(run, "segment long, bits binary"))


def build(keys: DataFrame, column: str, most_segments: int = MOST_SEGMENTS) -> BloomFilter:
    """As :func:`build_segments`, gathered into one filter that has room for all keys, if the limit allows."""
    wanted = (keys.count() * BITS_PER_KEY >> SEGMENT_BITS) + 1
    segments = np.zeros((min(most_segments, wanted), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in build_segments(keys, column, len(segments)).toLocalIterator():
        segments[row.segment] |= np.frombuffer(bytes(row.bits), np.uint8)
    return BloomFilter(segments)
