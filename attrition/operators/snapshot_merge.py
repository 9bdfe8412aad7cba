"""Merging inputs into keyed summary tables: the subscriber snapshot and the per-state summary.

Both merges are idempotent and commutative: the subscriber snapshot
keeps, per subscriber, the greatest row by (extract month, valid day
minutes, day minutes), and the state summary keeps sums per batch.  The
table's ledger lists what each merged month or batch held; an unchanged one
is skipped, and one that rows were added to is merged anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import extract as XT
from attrition.operators import store_audit as SA
from attrition.sources import snapshots

_SNAPSHOT_ORDER = "_order"


def _order_key() -> Column:
    m = F.col("total_day_minutes")
    valid = m.isNotNull() & ~F.isnan(m)
    return F.struct(F.col("extract_date"), valid.alias("valid"), F.when(valid, m).alias("minutes"))


def merge_subscriber_rows(snapshot: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert rows into the snapshot by subscriber_id, the greatest order key winning."""
    cols = [c for c in rows.columns if c != "subscriber_id"]
    union = rows if snapshot is None else snapshot.select(*rows.columns).unionByName(rows)
    best = F.max(F.struct(_order_key().alias(_SNAPSHOT_ORDER), *[F.col(c) for c in cols])).alias("b")
    merged = union.groupBy("subscriber_id").agg(best)
    return merged.select("subscriber_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def merge_extract_months(extract: DataFrame, path: str) -> int:
    """Merge every extract month that is new or has changed; returns how many were.

    The merge keeps the greatest row per subscriber by month, so months may be
    merged together, in any order and again: a corrected row that lands later
    changes its month's count or digest, and the whole month is merged anew.  The
    digest is a sum of row hashes, which repeated rows do not cancel out of.
    """
    spark = extract.sparkSession
    current = snapshots.latest(spark, path)
    months = extract.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*extract.columns).cast("decimal(38,0)")).alias("digest")
    )
    if current is not None:
        months = months.join(current.ledger, ["extract_date", "rows", "digest"], "left_anti")
    months = months.persist()
    try:
        n = months.count()
        if n == 0 and current is not None:
            return 0
        rows = XT.one_row_per_month(extract.join(months, "extract_date", "left_semi"))
        table = merge_subscriber_rows(None if current is None else current.table, rows)
        ledger = months if current is None else _replaced(current.ledger, months, ["extract_date"])
        snapshots.commit(path, 0 if current is None else current.number + 1, table, ledger)
        return n
    finally:
        months.unpersist()


def _replaced(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``old`` with the rows of every key in ``new`` replaced by those of ``new``."""
    return old.join(new.select(*key).distinct(), key, "left_anti").unionByName(new)


def read_subscriber_snapshot(spark: SparkSession, path: str) -> DataFrame:
    v = snapshots.latest(spark, path)
    if v is None:
        raise FileNotFoundError(f"no snapshot at {path}")
    return v.table


# ------------------------------------------------------------ state summary

BATCH_KEY = ["stream_id", "batch_id"]


def pending_batches(
    store: DataFrame, ledger: DataFrame | None, until=None, max_batches: int | None = None
) -> DataFrame:
    """Store batches that are new or have grown since they were merged, oldest first write first.

    ``until`` keeps only batches first written by then; ``max_batches``
    keeps only the oldest that many (a distributed top-n, never a sort of
    all batches in one task).
    """
    batches = store.groupBy(*BATCH_KEY).agg(
        F.min("written_at").alias("first_written_at"),
        F.count(F.lit(1)).alias("landed"),
        F.max("written_at").alias("last_written_at"),
    )
    if until is not None:
        batches = batches.where(F.col("first_written_at") <= F.lit(until))
    if ledger is not None:
        batches = batches.join(ledger, [*BATCH_KEY, "landed", "last_written_at"], "left_anti")
    if max_batches is not None:
        batches = batches.orderBy("first_written_at", *BATCH_KEY).limit(max_batches)
    return batches


def _add_up(per_batch: DataFrame) -> DataFrame:
    return per_batch.groupBy("state").agg(
        F.sum("documents").cast("long").alias("documents"),
        F.sum("churn_count").cast("long").alias("churn_count"),
        F.sum("day_minutes_sum").alias("day_minutes_sum"),
        F.sum("day_minutes_n").cast("long").alias("day_minutes_n"),
        F.max("last_batch_written_at").alias("last_batch_written_at"),
    )


def merge_store_batches(
    spark: SparkSession, path: str, store: DataFrame, until=None, max_batches: int | None = None
) -> int:
    """Merge pending store batches (first written by ``until``, at most ``max_batches``) into the summary.

    Pending batches are found with an anti join against the ledger, so an
    unchanged batch is never read again, the sums of one that has grown are
    replaced, and a restarted merge continues with what is left.  Returns the number of batches merged.
    """
    current = snapshots.latest(spark, path)
    ledger = None if current is None else current.ledger
    pending = pending_batches(store, ledger, until, max_batches).select(*BATCH_KEY, "landed", "last_written_at").persist()
    try:
        n = pending.count()
        if n == 0:
            return 0
        batch_rows = store.join(pending, BATCH_KEY, "left_semi")
        delta = SA.state_summary_delta(batch_rows)
        if current is None:
            table, ledger = delta, pending
        else:
            kept = current.table.join(pending.select(*BATCH_KEY), BATCH_KEY, "left_anti")
            table, ledger = kept.unionByName(delta), _replaced(current.ledger, pending, BATCH_KEY)
        snapshots.commit(path, 0 if current is None else current.number + 1, table, ledger)
        return n
    finally:
        pending.unpersist()


def read_state_summary(spark: SparkSession, path: str) -> DataFrame:
    v = snapshots.latest(spark, path)
    if v is None:
        return spark.createDataFrame(
            [],
            "state string, documents bigint, churn_count bigint, day_minutes_sum double, "
            "day_minutes_n bigint, last_batch_written_at timestamp",
        )
    return _add_up(v.table)
