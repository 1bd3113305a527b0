"""Archives read back equal the pages written. Pages are made up for the tests."""

import hashlib

from vitals.llm import warc
from vitals.session import scratch_path


def test_round_trip_of_odd_pages(spark):
    long, inner = "é" * 600, "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 50
    rows = [
        (1, "http://a/\nb", long, 0),
        (5, None, long, 0),
        (3, "http://c/", long, 0),
        (None, "http://n/", long, 0),
        (6, "http://d/", "short", 0),
        (7, "http://d/", "short", 0),
        (8, "", None, 0),
        (9, "u", inner, 0),
        (9, "u", inner, 0),
        (10, "u", "\r\n\r\n", 0),
    ]
    out = scratch_path(spark, "pages")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), out)
    got = sorted(map(tuple, warc.read_archives(spark, out).collect()), key=str)
    want = []
    for page, url, html, _ in rows:
        data = (html or "").encode()
        kept = html != long or page == 5
        want.append((page, url and url.replace("\n", "%0A"), len(data), hashlib.sha1(data).hexdigest(), "response" if kept else "revisit", None if kept else 5))
    assert got == sorted(want, key=str)


def test_no_pages(spark):
    out = scratch_path(spark, "pages")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), out)
    assert warc.read_archives(spark, out).count() == 0
