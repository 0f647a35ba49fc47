"""Paging through a list ordered by a unique key, as the admin UI does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 20


def page(df: DataFrame, order: str, number: int, size: int = PAGE_SIZE) -> DataFrame:
    """Rows ``(number-1)*size + 1`` through ``number*size`` in ``order``; pages start at 1.

    ``order`` must be unique so that a page is well defined. Spark plans
    ``orderBy().offset().limit()`` as a top-k that keeps ``number*size`` rows
    per task, which suits the early pages a UI shows. Deep pages are cheaper by
    key range from the previous page's last key: see ``page_after``.
    """
    if number < 1:
        raise ValueError("page numbers start at 1")
    return df.orderBy(F.col(order).asc()).offset((number - 1) * size).limit(size)


def page_after(df: DataFrame, order: str, after, size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` rows that follow key ``after`` (keyset paging, constant cost per page)."""
    return df.where(F.col(order) > F.lit(after)).orderBy(F.col(order).asc()).limit(size)


def page_count(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """One row: n_rows and n_pages = ceil(n_rows / size), which marks the last page."""
    n = F.count(F.lit(1))
    return df.agg(n.cast("long").alias("n_rows"), F.ceil(n / F.lit(size)).cast("long").alias("n_pages"))


# Reference SQL (DuckDB) -----------------------------------------------------------

PAGE_USERS_SQL = "SELECT id, name, email FROM app_users ORDER BY id LIMIT 20 OFFSET 20"

COUNT_USER_PAGES_SQL = "SELECT count(*) AS n_rows, CAST(ceil(count(*) / 20) AS BIGINT) AS n_pages FROM app_users"
