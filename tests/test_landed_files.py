"""Refreshing a kept summary opens only files that have landed since."""

import datetime as dt
import os
from pathlib import Path

from attrition import schema as S
from attrition.plans import extract_jobs, store_jobs
from attrition.sources import tables


def _make_unreadable(folder: Path) -> None:
    """Replace the content of data files, keeping length and time of change; corrupted on purpose for the test."""
    for file in folder.glob("part-*"):
        was = file.stat()
        file.write_bytes(b"\0" * was.st_size)
        os.utime(file, ns=(was.st_atime_ns, was.st_mtime_ns))


def test_snapshot_reads_only_new_files(spark, sf001, tmp_path):
    row = tables.extract(spark, sf001).dropna().first().asDict()
    folder, snapshot = tmp_path / "subscriber_usage.parquet", f"{tmp_path}/snapshot"

    def land(subscriber: int, minutes: float, month: int) -> None:
        changed = row | {"subscriber_id": subscriber, "total_day_minutes": minutes, "extract_date": dt.date(2026, month, 1)}
        spark.createDataFrame([changed], S.EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))

    def refreshed() -> dict[int, float]:
        return {r["subscriber_id"]: r["total_day_minutes"] for r in extract_jobs.latest_subscriber_snapshot(spark, str(tmp_path), snapshot).collect()}

    land(1, 10.0, 1)
    land(2, 20.0, 1)
    assert refreshed() == {1: 10.0, 2: 20.0}
    _make_unreadable(folder)
    assert refreshed() == {1: 10.0, 2: 20.0}
    land(1, 30.0, 2)
    land(2, 5.0, 1)  # a late row of a merged month, with fewer minutes than the one kept
    assert refreshed() == {1: 30.0, 2: 20.0}
    _make_unreadable(folder)
    assert refreshed() == {1: 30.0, 2: 20.0}


def test_snapshot_of_an_empty_extract(spark, tmp_path):
    spark.createDataFrame([], S.EXTRACT_SCHEMA).write.parquet(f"{tmp_path}/subscriber_usage.parquet")
    assert extract_jobs.latest_subscriber_snapshot(spark, str(tmp_path)).count() == 0


def test_state_summary_reads_nothing_without_new_files(spark, sf001, tmp_path):
    folder, summary = tmp_path / "prediction_store.parquet", f"{tmp_path}/summary"
    store = tables.predictions(spark, sf001)
    store.where("batch_id % 2 = 0").write.parquet(str(folder))
    first = sorted(store_jobs.incremental_state_summary(spark, str(tmp_path), summary).collect(), key=str)
    store.where("batch_id % 2 = 1").write.mode("append").parquet(str(folder))
    second = sorted(store_jobs.incremental_state_summary(spark, str(tmp_path), summary).collect(), key=str)
    assert first != second == sorted(store_jobs.incremental_state_summary(spark, sf001).collect(), key=str)
    _make_unreadable(folder)
    assert sorted(store_jobs.incremental_state_summary(spark, str(tmp_path), summary).collect(), key=str) == second
