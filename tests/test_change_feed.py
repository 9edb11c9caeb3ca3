"""Tests that the bar store reports the exact changes between two revisions, even after compaction."""

import pytest
from dawncast.sources import tables
from tests.support import make_bar, downloads, report, values


def test_last_record_returns_latest_match_for_predicate(store):
    for version in (1, 3, 3, 4, 8):
        store.add_record(tables.VERSION_IN_USE, {"version_no": version})
    records = [
        store.last_record(
            tables.VERSION_IN_USE, lambda row: row["version_no"] <= max_version
        )
        for max_version in (0, 2, 7, 9)
    ]
    assert records == [None, {"version_no": 1}, {"version_no": 4}, {"version_no": 8}]
