"""Polling feed pages from URLs. The pages are made up for the test and served as files."""

import pytest

from crashstar.plans import loading
from crashstar.plans.warehouse import Warehouse
from crashstar.sources import live_feed
from crashstar.sources.feed import read_feed_pages

PAGES = {
    1: '[{"collision_id": "1", "borough": "QUEENS"}, {"collision_id": "2"}]',
    2: " \r\n[]\n",
    3: '[{"collision_id": "3"}, {"colli',
    4: '﻿[{"collision_id": "4"}]',
    5: '[{"on_street_name": "AVENUE Ñ  "}, null]',
    6: "",
}
RECORDS = {1: 2, 2: 0, 5: 2}


@pytest.fixture()
def urls(spark, tmp_path):
    for page, text in PAGES.items():
        (tmp_path / f"{page}.json").write_bytes(text.encode())
    rows = [(p, f"file://{tmp_path}/{p}.json") for p in [9, *PAGES]] + [(7, None), (8, "no address")]
    return spark.createDataFrame(rows, "page_id long, url string")


def test_every_page_is_fetched_for_itself(spark, urls, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    got = {r.page_id: tuple(r)[1:] for r in loading.poll_live_feed(wh, urls, 5, pause=0).collect()}
    assert got == {p: (p in PAGES, PAGES.get(p), RECORDS.get(p)) for p in range(1, 10)}
    landed = wh.read("landed_pages")
    assert {(r.page_id, r.poll_id, r.body) for r in landed.collect()} == {(p, 5, text) for p, text in PAGES.items()}
    assert read_feed_pages(landed).groupBy("page_id").count().count() == 2
    problems = {r.page_id: r.problem for r in wh.read("failed_pages").collect()}
    assert problems == {p: "no_answer" for p in (7, 8, 9)} | {p: "malformed_body" for p in (3, 4, 6)}
    # A repeated poll lands nothing twice.
    loading.poll_live_feed(wh, urls, 6, pause=0)
    assert wh.read("landed_pages").count() == len(PAGES)


def test_text_that_looks_like_a_record_is_none(spark):
    body = '["{\\"borough\\": \\"QUEENS\\"}", {"borough": "BRONX", "borough": "BRONX"}]'
    pages = spark.createDataFrame([(1, 200, body)], "page_id long, status int, body string")
    assert [(r.position, r.borough) for r in read_feed_pages(pages).orderBy("position").collect()] == [(1, None), (2, "BRONX")]


def test_a_failed_request_is_made_once_more(monkeypatch, tmp_path):
    asked = []

    def refuse(url, timeout):
        asked.append(url)
        raise live_feed.HTTPError(url, 503, "busy", {}, None)

    monkeypatch.setattr(live_feed, "urlopen", refuse)
    assert live_feed.get_page("http://feed.example/page", 1, 0) == (503, None)
    assert len(asked) == 2
