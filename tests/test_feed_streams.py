"""Streams over landed files: the batch report and topics by saved models."""

from datetime import datetime

import pytest
from textclf.streaming import ingest_lag

ROWS = [
    (1, "p", 5, b"a"), (1, "p", 5, b"a"), (1, "q", 5, b"a"),  # two new paths, one landed twice
    (2, "p", 4, b"z"), (2, "p", 5, b"a"),                      # one late, one equal
    (4, "p", 5, b"b"), (4, "q", 6, b"a"), (4, "q", 7, b"a"),  # newer by content; newer twice at once
    (5, "p", 5, b"a"), (5, "p", 5, b"a"),                      # late by content, twice
]
REPORT = [(1, 3, 2, 0), (2, 2, 0, 1), (4, 3, 2, 0), (5, 2, 0, 2)]


def feed(spark, rows):
    return spark.createDataFrame([(b, p, datetime(2026, 1, t), len(c), c) for b, p, t, c in rows], ingest_lag.FEED_SCHEMA)


def test_batch_report(spark):
    assert sorted(map(tuple, ingest_lag.batch_report(feed(spark, ROWS)).collect())) == REPORT


def test_report_after_a_stop_in_the_middle_of_a_batch(spark, tmp_path):
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    for rows in (ROWS[:4], ROWS[4:], []):
        if rows:
            feed(spark, rows).write.mode("append").parquet(landing)
        ingest_lag.log_feed(spark, landing, state, f"{state}/checkpoint")
    landed = spark.read.schema(ingest_lag.FEED_SCHEMA).parquet(f"{state}/landed")
    assert sorted(map(tuple, ingest_lag.batch_report(landed).collect())) == REPORT


def test_stored_feed(spark, tiny):
    found = ingest_lag.stream_ingest_lag(spark, tiny).collect()
    landed = spark.read.parquet(f"{tiny}/corpus_batches.parquet").groupBy("batch_id").count().collect()
    assert {(r["batch_id"], r["rows_landed"]) for r in found} == set(map(tuple, landed))
