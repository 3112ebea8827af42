"""Web archives and URL rules on small, made-up pages."""

from __future__ import annotations

import hashlib
import io

import pytest

from fareline.llm.url_rules import UrlRule, judge_urls
from fareline.llm.warc import WarcError, read_archives, read_records, write_archives, write_record


def test_pages_come_back_from_the_archives(spark, tmp_path):
    body = "<p>é</p>" * 30
    pages = [(3, "http://a/?q=ü x", body), (1, None, body), (2, "http://b", "short"), (5, "http://c", "short"), (6, "u", None),
             (7, "line\r\nbreak", "x" * 700_000), (None, "http://d", body), (8, "http://e", "\r\n\r\n" + body)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = f"file://{tmp_path}/archives"
    got = read_archives(write_archives(frame, folder), folder).collect()
    assert len(got) == len(pages)
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for r in got:
        payload = html[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if r["page_id"] == 3 else ("response", None))
        assert r["html"] == (None if r["page_id"] == 3 else payload.decode())
    none = f"file://{tmp_path}/none"
    assert read_archives(write_archives(frame.where("false"), none), none).count() == 0


def test_damaged_archives_are_refused():
    record = write_record({"WARC-Type": "response"}, b"HTTP/1.1 200 OK\r\n\r\nbody")
    assert [r.payload for r in read_records(io.BytesIO(record * 3))] == [b"body"] * 3
    forged = write_record({"WARC-Type": "response", "WARC-Payload-Digest": "sha256:00"}, b"HTTP/1.1 200 OK\r\n\r\nbody")
    for data in (record[:-5], record + b"junk", forged):
        with pytest.raises(WarcError):
            list(read_records(io.BytesIO(data)))


def test_longest_rule_decides(spark):
    rules = [UrlRule("org", "/", "allow"), UrlRule("a.org", "/es/", "block"), UrlRule("a.org", "/en/1", "block"),
             UrlRule("com", "/x*/end", "block"), UrlRule("", "/never", "block")]
    cases = {"http://A.org/es/1": ("a.org", "/es/1", "a.org/es/", "block"), "https://w.a.org/en/12?x": ("w.a.org", "/en/12", "a.org/en/1", "block"),
             "http://ba.org/es/": ("ba.org", "/es/", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"),
             "http://b.com/xy/z/end/more": ("b.com", "/xy/z/end/more", "com/x*/end", "block"), "a.org/es/": ("", "", None, "allow"),
             "ftp://a.org?p=/es/": ("a.org", "", None, "allow"), None: ("", "", None, "allow")}
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(frame, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(frame.where("false"), rules).count() == 0
