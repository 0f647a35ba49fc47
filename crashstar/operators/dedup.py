"""Keep one row per key: the first one by an explicit total order.

Implemented as ``groupBy(key).agg(min(struct(order..., payload...)))``. ``min``
on a struct compares field by field with nulls first and strings by code point,
which is exactly the tie-break the loads need. Unlike a ``row_number`` window it
aggregates partially on the map side, so a key that holds a third of all rows
is reduced to one row per input partition before the shuffle instead of landing
whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order``, then by every other column.

    Rows equal in all columns are interchangeable, so the result is
    deterministic. Column order of ``df`` is preserved.
    """
    firsts = df.groupBy(*keys).agg(F.expr(f"min({_ordered(df, keys, order)})").alias("_first"))
    return _unpacked(firsts, "_first", keys, df.columns)


def keep_last_of_changed(df: DataFrame, keys: list[str], order: list[str], content: list[str]) -> DataFrame:
    """The last row by ``order`` of each key whose rows differ in ``content`` (SQL expressions)."""
    digest = f"md5(to_json(struct({', '.join(content)})))"
    lasts = df.withColumn("_content", F.expr(digest)).groupBy(*keys).agg(
        F.expr(f"max({_ordered(df, keys, order)})").alias("_last"), F.expr("min(_content) < max(_content)").alias("_changed")
    )
    return _unpacked(lasts.where("_changed"), "_last", keys, df.columns)


def _ordered(df: DataFrame, keys: list[str], order: list[str]) -> str:
    rest = [c for c in df.columns if c not in keys and c not in order]
    return f"struct({', '.join(f'`{c}`' for c in order + rest)})"


def _unpacked(rows: DataFrame, struct: str, keys: list[str], columns: list[str]) -> DataFrame:
    return rows.selectExpr(*[f"`{c}`" if c in keys else f"{struct}.`{c}` AS `{c}`" for c in columns])
