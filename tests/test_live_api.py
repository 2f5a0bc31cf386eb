"""Tests for the HTTP client and live API source, using fake transports instead of the network."""

import io
import json
import socket
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse
from urllib.response import addinfourl

import pytest

from bestiary.jobs.ingest import Loader
from bestiary.plans.responses import with_reject_reason
from bestiary.queries.landing import fetch_documents_live
from bestiary.queries.worklists import pending_details
from bestiary.sources import http_client
from bestiary.sources.api import IncompleteListingError, LiveApi
from bestiary.sources.http_client import HttpClient
from bestiary.tables import INDEX, REJECTS
from tests.awkward import awkward_catalogue
from tests.helpers import (
    row_multiset,
    make_df,
    march_utc,
    collect_tuples,
    write_input_tables,
)

ROOT = "https://host.test"


def fetch(outcomes, urls, **options):
    """Fetch `urls` with a fake transport that replays `outcomes`; return the statuses and requested URLs."""
    requested_urls, outcomes = [], iter(outcomes)

    def transport(url, timeout):
        requested_urls.append(url)
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome, "{}"

    responses = HttpClient(transport, backoff=0, **options).fetch(urls, "/api/")
    return [response["http_status"] for response in responses], requested_urls


def test_retries_only_transient_failures():
    statuses, requested_urls = fetch(
        [429, TimeoutError(), 200, 404, 503, 503, 503], ["/api/a", "/api/b", "/api/c"]
    )
    assert statuses == [200, 404, 503]
    assert requested_urls == ["/api/a"] * 3 + ["/api/b"] + ["/api/c"] * 3


def test_requests_every_url_during_api_outage():
    urls = [f"/api/{key}" for key in range(9)]
    assert fetch([URLError(socket.gaierror())] * 9, urls) == ([None] * 9, urls)


def test_timeouts_do_not_affect_other_urls():
    urls = [f"/api/{key}" for key in range(1_000)]
    statuses, requested_urls = fetch([TimeoutError()] * 9 + [200] * 997, urls)
    assert statuses == [None] * 3 + [200] * 997
    assert set(requested_urls) == set(urls)


def test_urls_outside_the_api_are_never_requested(spark):
    assert fetch([200], ["file:///elsewhere", "/api/a"]) == ([None, 200], ["/api/a"])
    rejected_df = LiveApi(spark, ROOT, connections=1).get(
        "creature", make_df(spark, "url string", [("file:///elsewhere",)])
    )
    assert collect_tuples(with_reject_reason(rejected_df).select("reason")) == [
        ("not_requested",)
    ]


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise HTTPError(
                request.full_url, 404, "Not Found", {}, io.BytesIO(b"no such")
            )
        return addinfourl(io.BytesIO("é".encode()), {}, request.full_url, 200)

    monkeypatch.setattr(http_client, "urlopen", fake_urlopen)
    assert http_client.http_get(f"{ROOT}/here", 1) == (200, "é")
    assert http_client.http_get(f"{ROOT}/gone", 1) == (404, "no such")


def make_listing_api(spark, item_count, *, failing=None, with_next=True, granted=10):
    """Build a fake API that lists `item_count` creatures, `granted` per page, and always returns 503 at offset `failing`."""

    def transport(url, timeout):
        offset = int(parse_qs(urlparse(url).query)["offset"][0])
        page = {
            "results": [
                {"url": f"/creature/{creature_id}/"}
                for creature_id in range(offset, min(offset + granted, item_count))
            ]
        }
        if with_next:
            page["next"] = "more" if offset + granted < item_count else None
        return 503 if offset == failing else 200, json.dumps(page)

    return LiveApi(
        spark,
        ROOT,
        client=HttpClient(transport, backoff=0),
        connections=2,
        page_size=10,
    )


@pytest.mark.parametrize(
    ("items", "options"),
    [
        (53, {"failing": 70}),
        (0, {}),
        (23, {"with_next": False}),
        (20, {"with_next": False}),
        (15, {"granted": 4}),
    ],
)
def test_live_index_load_paginates_through_all_results(
    spark, warehouse, items, options
):
    appended_df = Loader(
        warehouse, make_listing_api(spark, items, **options), march_utc(31)
    ).load_index()
    assert row_multiset(appended_df.select("creature_id")) == row_multiset(
        [(creature_id,) for creature_id in range(items)]
    )
    assert warehouse.read(REJECTS).isEmpty()


@pytest.mark.parametrize("failing", [0, 10, 30])
def test_live_index_load_aborts_on_failed_page(spark, warehouse, failing):
    with pytest.raises(IncompleteListingError, match=f"offset={failing} "):
        Loader(
            warehouse, make_listing_api(spark, 53, failing=failing), march_utc(31)
        ).load_index()
    assert warehouse.read(INDEX).isEmpty()


@pytest.mark.parametrize("awkward", [False, True])
def test_every_pending_creature_is_requested_once_and_landed(
    spark, data_root, tmp_path, awkward
):
    request_log = tmp_path / "requests"

    def transport(url, timeout):
        with request_log.open("a") as file:
            file.write(f"{url}\n")
        return (404, "") if url.endswith("0/") else (200, json.dumps({"asked": url}))

    data_dir = (
        write_input_tables(tmp_path, awkward_catalogue())
        if awkward
        else str(data_root / "sf0.01")
    )
    fetched_rows = collect_tuples(
        fetch_documents_live(
            spark, data_dir, LiveApi(spark, client=HttpClient(transport), connections=3)
        )
    )
    pending_rows = collect_tuples(
        pending_details(spark, data_dir).select("creature_id", "url")
    )
    assert row_multiset([row[:2] for row in fetched_rows]) == row_multiset(pending_rows)
    assert sorted(request_log.read_text().splitlines()) == sorted(
        {url for _, url in pending_rows}
    )
    for _, url, *response in fetched_rows:
        assert response == (
            [404, "", False]
            if url.endswith("0/")
            else [200, json.dumps({"asked": url}), True]
        )
