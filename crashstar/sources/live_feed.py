"""Fetching the feed's pages from their URLs.

Requests run in Spark tasks, each page for itself: one that fails neither stops
nor changes another. A task that is lost with its executor asks again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.schemas import FEED_PAGES_SCHEMA

_ANSWER = pa.schema(
    [("page_id", pa.int64()), ("requested_at", pa.timestamp("us")), ("url", pa.string()), ("status", pa.int32()), ("body", pa.string())]
)


def get_page(url: str | None, timeout: float, pause: float) -> tuple[int | None, str | None]:
    """(status, text) of ``url``. A request that fails is made once more, after ``pause`` seconds.

    Only status 200 is a success; without it there is no text, and without any
    answer no status either. Bytes that are not UTF-8 become U+FFFD.
    """
    status = None
    for attempt in range(2):
        if attempt:
            time.sleep(pause)
        try:
            with urlopen(url or "", timeout=timeout) as answer:
                status = answer.status or 200  # a file has no status
                if status == 200:
                    return status, answer.read().decode("utf-8", "replace")
        except HTTPError as refused:
            status = refused.code
        except (OSError, HTTPException, ValueError):
            status = None
    return status, None


def fetch_pages(urls: DataFrame, poll_id: int, at_once: int = 32, timeout: float = 60, pause: float = 1) -> DataFrame:
    """The answer to each of ``urls`` (page_id, url), with the columns of landed feed pages.

    No more than ``at_once`` requests run at the same time. The frame asks the
    feed whenever it is computed, so write it down before using it.
    """

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                asked = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body = get_page(page["url"], timeout, pause)
                yield pa.RecordBatch.from_pylist([page | {"requested_at": asked, "status": status, "body": body}], schema=_ANSWER)

    schema = "page_id long, requested_at timestamp_ntz, url string, status int, body string"
    spread = urls.select("page_id", "url").repartition(at_once)
    return spread.mapInArrow(answers, schema).withColumn("poll_id", F.lit(poll_id).cast("long")).select(*FEED_PAGES_SCHEMA.fieldNames())
