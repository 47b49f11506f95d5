"""Tests for the crawler against a fake site, and for the HTTP transport with a stubbed URL opener."""

from __future__ import annotations

import gzip
import io
import json
import zlib
from dataclasses import replace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from aislemill import jobs
from aislemill.feeds import RESULTS_FEED
from aislemill.plans.crawl.live import Crawler, make_live_fetcher
from aislemill.sources.fetch import fetch, http_transport
from aislemill.sources.templates import read_template_files
from tests.support.compare import collect_sorted_rows
from tests.support.crawls import build_category_list_body


def make_fake_site(refused_pages=()):
    """Return a fake transport serving the pet and specials categories, each with two pages that echo the request."""
    bundled_list = build_category_list_body("pet", "specials")

    def handle_request(request):
        if request.get("page") in refused_pages:
            raise ConnectionError("stopped on purpose")
        if request["url"].endswith("/list"):
            return 200, (
                bundled_list
                if "bundled" in request["url"]
                else '{"catalogGroupView":[{"seoToken":"pet"}]}'
            )
        if request["method"] == "GET":
            search_results = {
                "noOfResults": 49,
                "results": [{"_type": "PRODUCT", "name": request["url"]}],
            }
            return 200, json.dumps({"pageProps": {"searchResults": search_results}})
        payload = json.loads(request["payload"])
        product = {"Stockcode": payload["pageNumber"], "Name": payload["categoryId"]}
        return 200, json.dumps(
            {"TotalRecordCount": 25, "Bundles": [{"Products": [product]}]}
        )

    return handle_request


def make_crawler(spark, capture_dir, transport, **options):
    return Crawler(spark, capture_dir, make_live_fetcher(transport), **options)


@pytest.fixture
def crawls(spark):
    return spark.sql(
        "VALUES (1L, 'bundled', 7L), (2L, 'results', 8L) crawls(crawl_id, feed, store_id)"
    )


def test_interrupted_crawl_resumes_without_repeating_requests(spark, crawls, tmp_path):
    capture_dir = str(tmp_path)
    with pytest.raises(Exception, match="stopped on purpose"):
        make_crawler(spark, capture_dir, make_fake_site(refused_pages=[2])).run(
            crawls.where("feed = 'bundled'")
        )
    make_crawler(spark, capture_dir, make_fake_site(refused_pages=[None, 0])).run(
        crawls.where("feed = 'bundled'")
    )
    make_crawler(spark, capture_dir, make_fake_site(), commit_every=1).run(crawls)
    final_crawler = make_crawler(
        spark, capture_dir, make_fake_site(refused_pages=[None, 0, 1, 2])
    )
    final_crawler.run(crawls)

    pages_df = final_crawler.captured("bundled_pages")
    assert collect_sorted_rows(pages_df, "store_id", "slug", "page") == [
        (7, "pet", page) for page in range(3)
    ]
    assert pages_df.select("response_id").distinct().count() == 3
    assert collect_sorted_rows(
        jobs.scan_products_bundled(spark, capture_dir), "stockcode", "name"
    ) == [(1, "n-pet"), (2, "n-pet")]
    assert collect_sorted_rows(
        jobs.scan_products_results(spark, capture_dir), "name"
    ) == [
        (f"https://results.example/browse/pet.json?page={page}&slug=pet",)
        for page in (1, 2)
    ]


def test_retry_refetches_only_unusable_pages(spark, crawls, tmp_path):
    site = make_fake_site()
    capture_dir = str(tmp_path)
    make_crawler(
        spark,
        capture_dir,
        lambda request: (200, "") if request.get("page") == 2 else site(request),
    ).run(crawls)
    crawler = make_crawler(
        spark, str(tmp_path), make_fake_site(refused_pages=[None, 0, 1]), retry=True
    )
    crawler.run(crawls)
    assert collect_sorted_rows(crawler.captured("bundled_pages"), "page") == [
        (0,),
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(
        jobs.scan_products_bundled(spark, str(tmp_path)), "stockcode"
    ) == [(1,), (2,)]


def test_failed_category_list_is_retried_and_pages_are_fetched_per_store(
    spark, tmp_path
):
    site = make_fake_site()
    capture_dir = str(tmp_path)
    crawls = spark.sql(
        "VALUES (1L, 'results', 7L), (2L, 'results', 8L) crawls(crawl_id, feed, store_id)"
    )
    feeds = [replace(RESULTS_FEED, product_url="https://results.example/{store_id}/")]
    first_crawler = make_crawler(
        spark,
        capture_dir,
        lambda request: (503, "") if request["store_id"] == 8 else site(request),
    )
    first_crawler.run(crawls, feeds=feeds)
    make_crawler(spark, capture_dir, site, retry=True).run(crawls, feeds=feeds)
    assert collect_sorted_rows(
        first_crawler.captured("category_lists"), "crawl_id", "status"
    ) == [(1, 200), (2, 200), (2, 503)]
    assert collect_sorted_rows(
        jobs.scan_products_results(spark, capture_dir).where("page = 1"), "name"
    ) == [
        (f"https://results.example/{store_id}/pet.json?page=1&slug=pet",)
        for store_id in (7, 8)
    ]
    assert collect_sorted_rows(
        jobs.ingest_results(spark, capture_dir), "crawl_id", "row_count"
    ) == [(1, 2), (2, 2)]


def test_templates_override_payloads_and_add_categories(spark, crawls, tmp_path):
    templates = [
        {"url": f"/shop/{slug}", "categoryId": "é", "pageNumber": 9}
        for slug in ("pet", "specials")
    ]
    (tmp_path / "7.json").write_text(
        json.dumps(templates, ensure_ascii=False, indent=1), encoding="utf-8"
    )
    capture_dir = str(tmp_path / "captures")
    make_crawler(spark, capture_dir, make_fake_site()).run(
        crawls, read_template_files(spark, str(tmp_path))
    )
    products = collect_sorted_rows(
        jobs.scan_products_bundled(spark, capture_dir), "slug", "stockcode", "name"
    )
    assert products == [
        (slug, page, "é") for slug in ("pet", "specials") for page in (1, 2)
    ]


def test_fetch_concurrency_is_limited_to_the_connection_count(spark):
    responses_df = fetch(
        spark.range(1000), lambda request: (200, str(request["id"])), connections=3
    )
    assert responses_df.rdd.getNumPartitions() == 3
    assert responses_df.where("body = id AND fetched_at <= received_at").count() == 1000


class TestHttpTransport:
    request = {
        "feed": "results",
        "method": "POST",
        "url": "https://shop.example/café?a=1",
        "payload": '"é"',
    }

    @staticmethod
    def network(*outcomes):
        """Return a stub opener and its call log. Each call uses the next HTTP status; None simulates a timeout."""
        calls = []

        def open_url(request, timeout):
            calls.append((request, timeout))
            status = outcomes[len(calls) - 1]
            body = io.BytesIO("é".encode())
            if status == 200:
                return addinfourl(body, {}, request.full_url, status)
            raise (
                TimeoutError()
                if status is None
                else HTTPError(request.full_url, status, "", {}, body)
            )

        return open_url, calls

    def test_request_includes_body_headers_and_timeout(self):
        open_url, calls = self.network(200)
        # The key is a dummy test value.
        send = http_transport(
            {"results": {"Key": "made-up"}}, timeout=4, open_url=open_url
        )
        assert send(self.request) == (200, "é")
        ((sent_request, timeout),) = calls
        assert (sent_request.full_url, sent_request.method) == (
            "https://shop.example/caf%C3%A9?a=1",
            "POST",
        )
        assert (sent_request.data, sent_request.headers["Key"], timeout) == (
            '"é"'.encode(),
            "made-up",
            4,
        )

    def test_list_and_page_requests_use_separate_headers(self):
        open_url, calls = self.network(200, 200)
        # The key and cookie are dummy test values.
        page_headers = {"results": {"Cookie": "store={store_id}"}}
        list_headers = {"results": {"Key": "made-up"}}
        send = http_transport(
            page_headers, open_url=open_url, list_headers=list_headers
        )
        send(self.request)
        send({**self.request, "page": 0, "store_id": 7})
        sent_headers = [
            (request.get_header("Key"), request.get_header("Cookie"))
            for request, _ in calls
        ]
        assert sent_headers == [("made-up", None), (None, "store=7")]

    @pytest.mark.parametrize(
        ("encoding", "content", "answer"),
        [
            ("gzip", gzip.compress(b"{}"), (200, "{}")),
            ("deflate", zlib.compress(b"{}"), (200, "{}")),
            ("deflate", zlib.compress(b"{}")[2:-4], (200, "{}")),
            ("gzip", gzip.compress(b"{}")[:-3], (None, None)),
        ],
        ids=["gzip", "deflate", "bare deflate", "cut off"],
    )
    def test_compressed_responses_are_decoded(self, encoding, content, answer):
        def open_url(request, timeout):
            return addinfourl(
                io.BytesIO(content),
                {"Content-Encoding": encoding},
                request.full_url,
                200,
            )

        assert http_transport(attempts=1, open_url=open_url)(self.request) == answer

    @pytest.mark.parametrize(
        ("outcomes", "answer"),
        [
            ((429, None, 200), (200, "é")),
            ((404,), (404, "é")),
            ((503, 503, None), (None, None)),
        ],
    )
    def test_only_transient_errors_are_retried(self, outcomes, answer):
        open_url, calls = self.network(*outcomes)
        assert http_transport(pause=0, open_url=open_url)(self.request) == answer
        assert len(calls) == len(outcomes)
