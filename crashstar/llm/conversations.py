"""Repair of damaged conversations at the least cost.

A conversation is sound when its roles read ``user assistant user assistant …``,
if it likes after one system turn. Blank turns and turns that repeat an earlier
one must go; others may be kept, given another role or deleted, and empty turns may
be inserted. Every way to do so is a path through a graph whose nodes say how far
the repair has come and which roles may follow.

A path weighs one integer. Its high digits are the cost; below them stands one
octal digit for each edit, in order, with zeros after the last. So the smallest
integer is the cheapest repair and, among equally cheap ones, the one whose edits
come first in the alphabet. One minimum per node decides everything.

Turns travel sorted through the tasks and are never collected: first a few bytes
for each turn, to choose the edits, then the texts, to apply them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashstar.llm.lineage import cut

EDITS = "DIKR"  # delete, insert, keep, change the role; the digits 1 to 4 in this order
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
#: What each edit costs; a turn that is cut off and stays costs one more.
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What stands at the end so far: nothing, a system turn, a user turn, an assistant's. In each case
#: the role that comes next, and the case it leads to.
NEXT = [("u", 2), ("u", 2), ("a", 3), ("u", 2)]
#: Edits that complete what a conversation lacks at its end.
ENDINGS = ["", "22", "2", ""]
#: Turns in one integer. A longer conversation is solved in several stretches, the last one first.
STRETCH = 1000

MUST_GO, CUT_OFF = 4, 8
_INITIALS = {"s": 1, "u": 2, "a": 3}
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def cheapest_edits(turns: bytes | bytearray, stretch: int = STRETCH) -> tuple[int, str]:
    """(cost, edits) of the best repair.

    Each byte stands for a turn: 1 system, 2 user, 3 assistant or 0 another role, plus MUST_GO and CUT_OFF.
    """
    goes_on = [(COSTS[INSERT] * len(e), e) for e in ENDINGS]
    solved: list[list[tuple[str, int | None]]] = []
    for end in range(len(turns), 0, -stretch):
        part = turns[max(0, end - stretch) : end]
        width = 3 * (2 * len(part) + 3)
        top, mask = width - 3, (1 << width) - 1
        weights = [(cost << width) | (int(digits or "0", 8) << (width - 3 * len(digits))) for cost, digits in goes_on]

        def then(edit: int, extra: int, weight: int) -> int:
            """``weight`` with an edit before all others."""
            return (((weight >> width) + COSTS[edit] + extra) << width) | (edit << top) | ((weight & mask) >> 3)

        for turn in reversed(part):
            role, extra = turn & 3, turn // CUT_OFF
            best = []
            for case, (wanted, led) in enumerate(NEXT):
                ways = [then(DELETE, 0, weights[case])]
                if not turn & MUST_GO:
                    ways.append(then(REROLE, extra, weights[led]))
                    if role == _INITIALS[wanted]:
                        ways.append(then(KEEP, extra, weights[led]))
                    elif role == 1 and case == 0:
                        ways.append(then(KEEP, extra, weights[1]))
                best.append(min(ways))
            weights = [min(own, then(INSERT, 0, best[led])) for own, (_, led) in zip(best, NEXT)]
        digits = [f"{w & mask:0{width // 3}o}".rstrip("0") for w in weights]
        # The last digit of an earlier stretch names the way that its successor goes on.
        solved.append([(d[:-1], int(d[-1]) - 1) if solved else (d, None) for d in digits])
        order = sorted(range(4), key=digits.__getitem__)
        if end > stretch:
            ranks = [order.index(case) for case in range(4)]
            goes_on = [(w >> width, str(rank + 1)) for w, rank in zip(weights, ranks)]
            solved[-1] = [solved[-1][case] for case in order]
    if not solved:
        return 0, ""
    letters, case = [], 0
    for ways in reversed(solved):
        some, case = ways[case]
        letters.append(some)
    return weights[0] >> width, "".join(letters).translate(str.maketrans("1234", EDITS))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _prepared(turns: DataFrame) -> DataFrame:
    """Null roles and texts as one space, and a digest that tells turns of one number apart."""
    return turns.selectExpr("conv_id", "turn", "coalesce(role, ' ') AS role", "coalesce(text, ' ') AS text").selectExpr(
        "*", "md5(concat(length(role), ':', role, text)) AS digest"
    )


def find_edits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and the edits that mend it.

    Turns are taken by number, null first; those with one number in a fixed
    order. ``gaps`` counts the numbers missing between the first and the last.
    Each turn counts for its first fault only: blank, duplicate of an earlier turn's role and
    text, or truncated, that is not ending in ``.``, ``!`` or ``?``. ``illegal``
    counts neighbours whose roles may not follow each other. ``audit`` has one
    letter per edit: Keep, Rerole, Delete or Insert.
    """
    facts = _prepared(turns).selectExpr(
        "conv_id", "turn", "digest", "left(role, 1) AS initial",
        r"NOT text rlike '[^\\x20\\x09-\\x0D]' AS blank", r"NOT text rlike '[.!?][\\x20\\x09-\\x0D]*\\z' AS cut_off",
    )
    earlier = Window.partitionBy("conv_id", "digest").orderBy("turn")
    seen = facts.repartition("conv_id").withColumn("repeated", F.row_number().over(earlier) > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in [c.split()[0] for c in _REPORT.split(", ")]])

        def reports() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                codes, blank, duplicate, truncated, illegal = bytearray(), 0, 0, 0, 0
                first = last = before = None
                numbers = 0
                for _, turn, initial, is_blank, is_cut_off, repeated in rows:
                    if turn is not None:
                        numbers += turn != last
                        first, last = turn if first is None else first, turn
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    repeated, is_cut_off = repeated and not is_blank, is_cut_off and not (is_blank or repeated)
                    blank, duplicate, truncated = blank + is_blank, duplicate + repeated, truncated + is_cut_off
                    codes.append(_INITIALS.get(initial, 0) + MUST_GO * (is_blank or repeated) + CUT_OFF * is_cut_off)
                gaps = 0 if first is None else last - first + 1 - numbers
                yield conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_edits(codes)

        return _batches(reports(), schema)

    ordered = seen.sortWithinPartitions("conv_id", "turn", "digest").select("conv_id", "turn", "initial", "blank", "cut_off", "repeated")
    return ordered.mapInArrow(run, _REPORT)


def _edited(rows: Iterator[tuple], audit: str) -> Iterator[tuple[int, str, str]]:
    """(place, role, text) of the repaired turns."""
    # An odd number of turns starts with a system turn, which is always a kept one.
    shift = (len(audit) - audit.count("D")) % 2
    place, left = 0, iter(audit)
    for edit in left:
        if edit == "I":
            role, text = None, ""
        else:
            role, text = next(rows)
        if edit != "D":
            yield place, role if edit == "K" else ("user", "assistant")[(place - shift) % 2], text
            place += 1


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the repaired conversations, each in one task and in order.

    ``edits`` are those that :func:`find_edits` gives for the same ``turns``.
    """
    first = edits.selectExpr("conv_id", "0 AS kind", "CAST(NULL AS BIGINT) AS turn", "'' AS digest", "'' AS role", "audit AS text")
    rest = _prepared(turns).selectExpr("conv_id", "1 AS kind", "turn", "digest", "role", "text")
    ordered = first.unionAll(rest).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                audit = next(rows)[2]
                for turn in _edited((r[1:] for r in rows), audit):
                    yield conv_id, *turn

        return _batches(repaired(), schema)

    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, place long, role string, text string")


def fingerprints(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation that :func:`apply_edits` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                found = hashlib.sha256()
                for _, place, role, text in rows:
                    found.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
                yield conv_id, found.hexdigest()

        return _batches(digests(), schema)

    return repaired.mapInArrow(run, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The faults, the edits and the repaired text's hash for every id of ``conv_ids``.

    A conversation of which ``turns`` has nothing gets zeros, no edits and the hash of nothing.
    """
    edits = cut(find_edits(turns))
    hashes = fingerprints(apply_edits(turns, edits)).withColumnRenamed("conv_id", "id")
    known = edits.withColumnRenamed("conv_id", "known")
    every = conv_ids.select("conv_id").distinct()
    joined = every.join(known, F.col("conv_id").eqNullSafe(F.col("known")), "left").join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    counts = [f"coalesce({c}, 0) AS {c}" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.selectExpr("conv_id", *counts, "coalesce(audit, '') AS audit", "coalesce(sha256, sha2('', 256)) AS repaired_sha256")
