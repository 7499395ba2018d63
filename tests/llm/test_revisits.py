"""Tests for WARC parsing and revisit resolution. All records and URLs are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgersift.llm.revisits import resolve_revisits
from ledgersift.llm.warc import canonicalize_url, parse_records, read_warc
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import with_clashing_columns
from tests.support import settings

BINARY_BODY = b"\xff\x00\r\n\r\nWARC/1.1\r\n\xc3"


def make_warc_record(
    record_id, url, minute, status, *headers: str, body: bytes = b"", extra: str = ""
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "\r\n"]).encode() + body
    return (
        (
            f"WARC/1.1\r\nWARC-Type: {'revisit' if status == 304 else 'response'}\r\n{extra}"
            f"WARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n"
            f"WARC-Date: 2026-01-01T00:{minute:02}:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_and_resolve(spark, records: list) -> list:
    parsed_df = parse_records(
        create_literal_df(spark, [(raw,) for raw in records], "record binary")
    )
    return resolve_revisits(
        with_clashing_columns(parsed_df).withColumn("full", lit(1))
    ).collect()


def test_resolves_by_http_validators_and_merges_only_allowed_headers(spark):
    url = "http://a.example/é"
    digest_profile = "WARC-Profile: x/identical-payload-digest\r\n"
    original_headers = (
        'ETag: "1"',
        "Last-Modified: May",
        "Content-Length: 17",
        "Vary: a",
        "vary: b",
        "X: é",
    )
    revisit_headers = (
        'etag: "1"',
        "Content-Length: 0",
        "VARY: c,\r\n d",
        "Connection: close, X",
        "X: hop",
    )
    records = [
        make_warc_record(
            "full",
            url,
            10,
            200,
            *original_headers,
            body=BINARY_BODY,
            extra="WARC-Payload-Digest: d\r\n",
        ),
        make_warc_record("error", url, 11, 500),
        make_warc_record("cut", url, 12, 200, extra="WARC-Truncated: length\r\n"),
        make_warc_record(
            "strong", "HTTPS://www.A.example:443/é#top", 20, 304, *revisit_headers
        ),
        make_warc_record("weak", url, 20, 304, 'ETag: W/"1"'),
        make_warc_record("dated", url, 20, 304, "Last-Modified: May"),
        make_warc_record(
            "digest", url, 20, 304, extra=f"{digest_profile}WARC-Payload-Digest: d\r\n"
        ),
        make_warc_record("newer", url, 20, 304, 'ETag: "2"', "Last-Modified: May"),
        make_warc_record("bare", url, 20, 304),
        make_warc_record("same minute", url, 10, 304, 'ETag: "1"'),
        make_warc_record("no url", "", 20, 304),
        make_warc_record("no date", url, 99, 304),
        None,
        b"",
    ]
    rows_by_id = {row.record_id: row for row in parse_and_resolve(spark, records)}
    assert {record_id: row.outcome for record_id, row in rows_by_id.items()} == {
        **dict.fromkeys(["strong", "weak", "dated", "digest"], "resolved"),
        "newer": "validator_mismatch",
        "bare": "unverifiable",
        "same minute": "no_earlier_response",
        **dict.fromkeys(["no url", "no date"], "unusable"),
    }
    merged_headers = [
        f"{name}: {value}" for name, value in rows_by_id["strong"].headers
    ]
    assert merged_headers == [
        "Last-Modified: May",
        "Content-Length: 17",
        "X: é",
        'etag: "1"',
        "VARY: c, d",
    ]
    assert (rows_by_id["strong"].payload, rows_by_id["newer"].payload) == (
        BINARY_BODY,
        None,
    )


def test_skewed_url_matches_latest_prior_response_across_ranges(spark):
    rng = Random(9)
    fetches = [
        (
            f"r{n:03}",
            rng.choice("hhhhhhabz"),
            rng.randrange(60),
            200 if n % 40 == 0 else 304,
        )
        for n in range(600)
    ]
    fetches += [*fetches[:50], ("s", "h", 30, 200), ("t", "h", 30, 200)]
    expected = Counter()
    for record_id, host, minute, status in fetches:
        prior_responses = [
            (m, rid) for rid, h, m, s in fetches if (h, s) == (host, 200) and m < minute
        ]
        expected[record_id, max(prior_responses, default=(0, None))[1]] += status == 304
    records = [
        make_warc_record(record_id, f"http://{host}", minute, s)
        for record_id, host, minute, s in fetches
    ]
    assert (
        Counter(
            (row.record_id, row.original_id)
            for row in parse_and_resolve(spark, records)
        )
        == expected
    )


def test_skewed_matched_and_unmatched_revisits_are_spread_across_partitions(spark):
    records = [
        make_warc_record("full", "http://hot", 0, 200, 'ETag: "1"', body=b"page")
    ]
    for host in ("hot", "unknown"):
        records += [
            make_warc_record("again", f"http://{host}", 1, 304, 'ETag: "1"')
        ] * 1000
    parsed_df = parse_records(
        create_literal_df(spark, [(raw,) for raw in records], "record binary")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        rows = (
            resolve_revisits(parsed_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    outcomes = Counter(
        (row.outcome, row.payload and bytes(row.payload)) for row in rows
    )
    assert outcomes == {
        ("resolved", b"page"): 1000,
        ("no_earlier_response", None): 1000,
    }
    assert max(Counter(row.task for row in rows).values()) < 400


def test_empty_crawl_has_no_revisits(spark):
    assert parse_and_resolve(spark, []) == []


def test_canonicalizes_urls(spark):
    cases = {
        "http://me@WWW.Shop.example:80?b=2&utm_source=x&a=1#c": "shop.example/?a=1&b=2",
        "<https://shop.example.:8080/A/>": "shop.example.:8080/A/",
        "https://shop.example/p?gclid=1": "shop.example/p",
        "dns:shop.example": None,
        "http://a/%7eb/%41%2f%zz%?%62=%c3%a9": "a/~b/A%2F%zz%?b=%C3%A9",
        "http://a/c/../x/./.y//z/%2E%2E": "a/x/.y//",
        "http://a/../..": "a/",
        None: None,
    }
    urls_df = create_literal_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_read_warc_splits_records_by_content_length(spark, tmp_path):
    bodies = [BINARY_BODY, b"", b"long" * 500_000]
    records = [
        make_warc_record(n, "http://a", 1, 200, body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    payloads = [bytes(row.payload) for row in read_warc(spark, str(tmp_path)).collect()]
    assert sorted(payloads) == sorted(bodies * 2)
    (tmp_path / "cut.warc").write_bytes(b"".join(records)[:-5])
    with pytest.raises(
        Exception, match="cut.warc has a damaged record after 2 whole ones"
    ):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize(
    ("suffix", "pack"),
    [("warc.gz", gzip.compress), ("warc", bytes), ("part", gzip.compress)],
)
def test_read_warc_streams_exact_bytes_regardless_of_file_extension(
    spark, tmp_path, suffix, pack
):
    rng = Random(3)
    fragments = [b"\r", b"\n", b"\r\n", b"\r\n\r\n", b"\xff", b"\xc3", b"WARC/1.1"]
    bodies = [
        b"".join(rng.choices(fragments, k=rng.randrange(2000))) for _ in range(300)
    ]
    bodies.append(make_warc_record("inner", "http://b", 1, 200) * 2)
    records = [
        make_warc_record(n, "http://a", 1, 200, body=body)
        for n, body in enumerate(bodies)
    ]
    archive_bytes = b"".join(map(pack, records))
    (tmp_path / f"crawl.{suffix}").write_bytes(archive_bytes)
    size_limit_keys = (
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    with settings(spark, dict.fromkeys(size_limit_keys, "1000")):
        crawl_df = read_warc(spark, str(tmp_path))
        assert (
            crawl_df.sparkSession is spark
            and spark.conf.get(size_limit_keys[1]) == "1000"
        )
        assert [bytes(row.payload) for row in crawl_df.collect()] == bodies
    (tmp_path / f"cut.{suffix}").write_bytes(archive_bytes[:-40])
    with pytest.raises(Exception, match="damaged record|FAILED_READ_FILE|EOFError"):
        read_warc(spark, str(tmp_path / f"cut.{suffix}")).collect()
