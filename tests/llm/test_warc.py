"""WARC round trips."""

import base64
import hashlib

from buslake.llm.warc import read_archives, write_archives


def test_round_trip(spark, tmp_path):
    # Made-up pages: copies, empty payloads, a payload that looks like a record, and urls with line breaks.
    tricky = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/", "same"), (5, None, "same"), (3, "http://b/\r\nX: y z", "é\n"), (4, "u", tricky),
             (2, "v", tricky), (7, "w", None), (6, "w", ""), (8, "big", "0123456789é" * 300000), (None, "n", "lost")]
    df = spark.createDataFrame([(*p, "q") for p in pages], "page_id long, url string, html string, payload_digest string")
    for least, revisits in ((0, {5: 1, 4: 2, 7: 6}), (5, {4: 2})):
        path = str(tmp_path / f"warc{least}")
        write_archives(df, path, "2026-01-01T00:00:00Z", least)
        got = {r.page_id: r for r in read_archives(spark, path).collect()}
        assert len(got) == 8
        for i, url, html in pages[:-1]:
            body = (html or "").encode()
            r = got[i]
            assert (r.payload_bytes, r.refers_to) == (len(body), revisits.get(i))
            assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert (r.record_type, r.payload) == (("revisit", None) if i in revisits else ("response", html or ""))
        assert got[3].url == "http://b/%0D%0AX:%20y%20z" and got[5].url is None


def test_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(df, str(tmp_path / "none"), "2026-01-01T00:00:00Z")
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
