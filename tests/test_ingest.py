"""Ingest validation on hand-built exports with invalid and conflicting rows."""

from __future__ import annotations

from datetime import datetime, timezone

from eventide.plans.ingest import read_ingested, validate_records, write_ingest

COLUMNS = "source_table string, log_offset long, topic string, partition_id int, key string, value string, ts timestamp, headers array<struct<key:string,value:binary>>"
T0 = datetime(2025, 6, 2, tzinfo=timezone.utc)


def test_copies_merge_conflicts_and_invalid_rows_are_quarantined(spark, scratch):
    rows = [
        ("a", 1, "t", 0, "k", "v", T0, None),
        ("a", 1, "t", 0, "k", "v", T0, None),  # consumer replay: identical copy
        ("a", 2, "t", 0, "k", "v", T0, None),
        ("a", 2, "t", 0, "k", "other", T0, None),  # same id, different value
        ("b", 2, "t", 0, "k", "v", T0, None),  # same position in another table is another record
        ("a", None, "t", 0, "k", "v", T0, None),  # no position
        ("a", 3, "t", 0, "k", "v", None, None),  # no time
        ("a", 4, "t", 0, "k", "v", T0, [(None, b"x")]),  # header without a name
        ("a", 5, "t", 0, None, None, T0, [("attempt", b"1")]),
    ]
    raw = spark.createDataFrame(rows, COLUMNS)
    records, quarantine = validate_records(raw)
    got = sorted((r.source_table, r.log_offset) for r in records.collect())
    assert got == [("a", 1), ("a", 5), ("b", 2)]
    reasons = sorted((-1 if r.log_offset is None else r.log_offset, r.reason) for r in quarantine.collect())
    assert reasons == [
        (-1, "invalid envelope"),
        (2, "conflicting copies"),
        (2, "conflicting copies"),
        (3, "invalid envelope"),
        (4, "invalid envelope"),
    ]
    write_ingest(records, quarantine, scratch)
    write_ingest(records, quarantine, scratch)
    assert read_ingested(spark, scratch).count() == 3
    assert read_ingested(spark, scratch, "quarantine").count() == 5
