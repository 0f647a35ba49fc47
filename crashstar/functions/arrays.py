"""Array expressions for the five vehicle and five factor slots."""

from __future__ import annotations

from pyspark.sql import DataFrame


def compact_sql(*cols: str) -> str:
    """Pack the slots into an array, dropping null and '' but keeping order and repeats.

    Later entries shift left, so element n need not come from slot n.
    """
    return f"filter(array({', '.join(cols)}), x -> x IS NOT NULL AND x <> '')"


def explode_positions(df: DataFrame, array_col: str, value_name: str, position_name: str, *keep: str) -> DataFrame:
    """One row per element with its 1-based position; an empty array gives no row."""
    return df.selectExpr(*keep, f"posexplode({array_col}) AS (_pos, {value_name})").selectExpr(
        *keep, value_name, f"CAST(_pos + 1 AS INT) AS {position_name}"
    )


def pair_by_position(
    df: DataFrame, left: str, right: str, left_name: str, right_name: str, *keep: str
) -> DataFrame:
    """Pair two arrays of each row element by element; the shorter one sets the length.

    ``arrays_zip`` pads the shorter array with nulls, so positions past the
    shorter length are dropped. Linear in the array length: no cross product.
    """
    zipped = df.selectExpr(
        *keep,
        f"least(size({left}), size({right})) AS _n",
        f"posexplode(arrays_zip({left}, {right})) AS (_pos, _pair)",
    )
    return zipped.where("_pos < _n").selectExpr(
        *keep,
        "CAST(_pos + 1 AS INT) AS position",
        f"_pair.{left} AS {left_name}",
        f"_pair.{right} AS {right_name}",
    )
