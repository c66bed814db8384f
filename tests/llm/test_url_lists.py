"""Captures against dated lists, worked out by hand; hosts and dates are made up."""

from __future__ import annotations

from hacienda.llm import url_lists

ENTRIES = [
    ("bad.example", True, "2024-01-10"), ("bad.example", False, "2024-02-01"), ("bad.example", True, "2024-03-01"),
    ("BAD.example", False, "2024-03-01"), ("sub.ok.example", True, "2024-01-01"), ("ok.example", True, "2024-01-05"),
    ("twice.example", True, "2024-01-01"), ("twice.example", True, "2024-01-03"), (None, True, "2024-01-01"), ("x.example", None, None),
]
CAPTURES = [
    ("https://bad.example/x", "2024-01-09", None), ("https://bad.example/x", "2024-01-10", "bad.example"),
    ("HTTP://u:p@A.Bad.Example.:80?q", "2024-01-31", "bad.example"), ("https://bad.example", "2024-02-01", None),
    ("https://bad.example", "2024-03-01", "bad.example"), ("https://notbad.example", "2024-01-20", None),
    ("https://sub.ok.example/", "2024-01-06", "sub.ok.example"), ("https://ok.example/", "2024-01-04", None),
    ("https://twice.example/", "2024-01-02", "twice.example"), ("https://twice.example/", "2024-05-02", "twice.example"),
    ("nonsense", "2024-01-20", None), (None, "2024-01-20", None), ("https://bad.example", None, None), ("https://bad.example/x", "2024-01-10", "bad.example"),
]


def test_captures(spark):
    entries = spark.createDataFrame(ENTRIES, "domain string, listed boolean, since string")
    captures = spark.createDataFrame([(i, *c, True) for i, c in enumerate(CAPTURES)], "page_id int, url string, fetched_on string, want string, blocked boolean")
    rows = url_lists.check_captures(captures, entries).collect()
    assert len(rows) == len(CAPTURES)
    assert all((r.matched_domain, r.blocked) == (r.want, r.want is not None) for r in rows), rows
    assert not any(r.blocked for r in url_lists.check_captures(captures, entries.limit(0)).collect())
    assert url_lists.check_captures(captures.limit(0), entries).count() == 0
