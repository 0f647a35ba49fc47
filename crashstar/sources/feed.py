"""The collision feed: landed HTTP responses turned into raw records.

A page is one polled response. A good page has status 200 and a body that is
one complete JSON array; each element is one record whose values are JSON
strings. Parsing is two-stage: the body is read as ``array<string>`` (every
element kept as its JSON text), then each element is read as an object of the
28 raw fields. Parsing the whole body straight into ``array<struct>`` would null
the entire page when a single element is not an object.

Everything here is a column expression or ``posexplode``; pages are independent,
so a failed page fails alone and nothing is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.schemas import RAW_FIELDS, RAW_SCHEMA
from crashstar.sources.topic import one_value_sql

_GOOD_BODY = f"status = 200 AND body rlike r'\\][\\t\\n\\r ]*\\z' AND {one_value_sql('body')}"
_ELEMENTS = "from_json(body, 'array<string>')"
# Only a page with a string that may hold an object needs the types of its elements.
_MAY_HOLD_TEXT = r"""body rlike r'[\[,][\t\n\r ]*"[\t\n\r ]*[{\\]'"""
_TYPED = f"CASE WHEN {_GOOD_BODY} AND {_MAY_HOLD_TEXT} THEN from_json(body, 'array<variant>') END"


def page_problem_sql() -> str:
    """'no_answer' without a status, 'http_<status>' unless it is 200, 'malformed_body' for unparsable 200 pages, else null.

    A good body ends with the closing bracket of its one array.
    """
    return (
        "CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_' || CAST(status AS STRING) "
        f"WHEN NOT coalesce({_GOOD_BODY} AND {_ELEMENTS} IS NOT NULL, false) THEN 'malformed_body' END"
    )


def page_records_sql() -> str:
    """Number of elements of a good page, else null."""
    return f"CAST(CASE WHEN {_GOOD_BODY} THEN array_size({_ELEMENTS}) END AS BIGINT)"


def failed_feed_pages(pages: DataFrame) -> DataFrame:
    """Pages that failed: page_id, poll_id, status and the problem."""
    return pages.selectExpr("page_id", "poll_id", "status", f"{page_problem_sql()} AS problem").where(
        "problem IS NOT NULL"
    )


def read_feed_pages(pages: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every good page: page_id, 1-based position and the 28 raw fields.

    A JSON string is taken as is; a number as its JSON text; null or an absent
    key gives null; unknown keys are ignored. An element that is not an object
    gives a row whose 28 fields are all null, also if it is a string that holds an
    object's text (where a record of its page repeats a key, this needs
    ``spark.sql.variant.allowDuplicateKeys``). ``keep`` passes
    page columns (e.g. ``requested_at``) through.
    """
    # A page that is not 200, or whose body is not one complete array, yields a
    # null array and so no rows; the body is parsed once.
    exploded = pages.selectExpr("*", f"transform({_TYPED}, e -> schema_of_variant(e)) AS _types").selectExpr(
        "page_id", *keep, "_types", f"posexplode(CASE WHEN {_GOOD_BODY} THEN {_ELEMENTS} END) AS (_pos, _element)"
    )
    parsed = exploded.selectExpr(
        "page_id",
        "CAST(_pos + 1 AS INT) AS position",
        f"from_json(CASE WHEN get(_types, _pos) = 'STRING' THEN NULL ELSE _element END, '{RAW_SCHEMA.simpleString()}') AS _record",
        *keep,
    )
    return parsed.selectExpr("page_id", "position", *[f"_record.{f} AS {f}" for f in RAW_FIELDS], *keep)


class _Members(list):
    """The (key, value) pairs of a JSON object, repeated keys included."""


_KINDS = {str: "string", float: "number", bool: "boolean", type(None): "null", _Members: "object", list: "array"}


def _number(text: str) -> float:
    return 0.0


def page_fields(body: str) -> Counter:
    """How many records of a good page have each (field, kind of value)."""
    elements = json.loads(body, object_pairs_hook=_Members, parse_int=_number, parse_float=_number, parse_constant=_number)
    records = [{(key, _KINDS[type(value)]) for key, value in e} for e in elements if type(e) is _Members]
    return Counter(found for record in records for found in record)


def _count_fields(batches):
    for pages in batches:
        rows = [
            # Half of a surrogate pair can't be written as UTF-8.
            (field.encode("utf-8", "replace").decode(), kind, n, requested_at)
            for body, requested_at in zip(pages["body"], pages["requested_at"])
            for (field, kind), n in page_fields(body).items()
        ]
        yield pd.DataFrame(rows, columns=["field", "kind", "records", "requested_at"])


def feed_schema_drift(pages: DataFrame) -> DataFrame:
    """Fields that the records of good pages carry, by kind of value, with their number and first and last request.

    ``expected`` marks the raw fields as strings, the only ones that loads use fully.
    Python reads the bodies, since Spark's JSON functions keep only one value of a
    repeated key. Pages are counted one by one, and only their counts are shuffled.
    """
    good = pages.where(f"{page_problem_sql()} IS NULL").select("body", "requested_at")
    found = good.mapInPandas(_count_fields, "field string, kind string, records long, requested_at timestamp_ntz")
    totals = found.groupBy("field", "kind").agg(
        F.sum("records").alias("records"), F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen")
    )
    expected = F.col("field").isin(RAW_FIELDS) & (F.col("kind") == "string")
    return totals.select("field", "kind", expected.alias("expected"), "records", "first_seen", "last_seen")


# Reference SQL (DuckDB) -----------------------------------------------------------

_GOOD_PAGE_SQL = "status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'"

READ_FEED_PAGES_SQL = f"""
WITH p AS (SELECT page_id, CAST(json(body) AS JSON[]) AS els FROM feed_pages WHERE {_GOOD_PAGE_SQL}),
e AS (SELECT page_id, unnest(els) AS el, generate_subscripts(els, 1) AS position FROM p)
SELECT page_id, CAST(position AS INTEGER) AS position,
    {", ".join(f"json_extract_string(el, '$.{f}') AS {f}" for f in RAW_FIELDS)}
FROM e
"""

FAILED_FEED_PAGES_SQL = f"""
SELECT * FROM (
    SELECT page_id, poll_id, status,
        CASE WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
             WHEN NOT ({_GOOD_PAGE_SQL}) THEN 'malformed_body' END AS problem
    FROM feed_pages)
WHERE problem IS NOT NULL
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH p AS (SELECT page_id, requested_at, CAST(json(body) AS JSON[]) AS els FROM feed_pages WHERE {_GOOD_PAGE_SQL}),
e AS (SELECT page_id, requested_at, unnest(els) AS el, generate_subscripts(els, 1) AS position FROM p),
k AS (SELECT DISTINCT page_id, position, requested_at, j.key AS field,
             CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
      FROM e, json_each(e.el) AS j WHERE json_type(el) = 'OBJECT')
SELECT field, kind, kind = 'string' AND field IN ({", ".join(f"'{f}'" for f in RAW_FIELDS)}) AS expected,
    count(*) AS records, min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM k GROUP BY field, kind
"""
