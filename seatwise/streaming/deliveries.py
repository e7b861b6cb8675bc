"""Reports of the mail worker applied to the outbox while they arrive.

Nothing but the notifications that a micro-batch reports on is read and written: each batch adds their new delivery
state to a table, and the outbox is the stored one with the last state of each notification. A notification takes
at most ``max_retry`` reports before its state is final, so the ids of those already applied travel with the state;
a copy that arrives batches later is known by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.ranking import latest_per_key, top_k_per_key
from seatwise.sources.schemas import SCHEMAS
from seatwise.sources.snapshot import Snapshot
from seatwise.streaming.batches import BatchTables

#: What a report can change, and the ids of the reports applied so far.
DELIVERY = {"status": "string", "retry_count": "int", "sent_at": "timestamp_ntz", "error_message": "string", "applied": "array<long>"}
STATE = "notification_id long, " + ", ".join(f"{name} {kind}" for name, kind in DELIVERY.items())


def _state(status: Column, retry_count: Column, sent_at: Column, error_message: Column, applied: Column) -> Column:
    return F.struct(*[c.cast(kind).alias(name)
                      for (name, kind), c in zip(DELIVERY.items(), (status, retry_count, sent_at, error_message, applied))])


def apply_reports(state: DataFrame, reports: DataFrame, max_retry: int = 3) -> DataFrame:
    """New state of the Pending notifications in ``state`` that ``reports`` (rows of ``delivery_results``) change.

    Reports apply in the order of poll_no and result_id, each once. A success makes a notification Sent, a failure
    counts an attempt and leaves its message; after ``max_retry`` attempts the notification is Failed. Reports on
    notifications that are not Pending, or not in ``state``, change nothing.
    """
    named = reports.select("notification_id", "poll_no", "result_id", "reported_at", "delivered", F.col("error_message").alias("message"))
    new = named.join(state.where("status = 'Pending'"), "notification_id").where(
        ~F.array_contains("applied", F.col("result_id"))).dropDuplicates(["result_id"])
    # No notification is still Pending after max_retry reports, so later ones cannot count.
    first = top_k_per_key(new, ["notification_id"], [F.col("poll_no"), F.col("result_id")], max_retry)
    report = F.struct("rank", "result_id", "reported_at", "delivered", F.col("message"))
    per_row = first.groupBy("notification_id").agg(
        F.array_sort(F.collect_list(report)).alias("reports"), F.any_value(F.struct(*DELIVERY)).alias("state"))

    def one(s: Column, r: Column) -> Column:
        attempts = s["retry_count"] + 1
        applied = F.array_append(s["applied"], r["result_id"])
        sent = _state(F.lit("Sent"), s["retry_count"], r["reported_at"], s["error_message"], applied)
        failed = _state(F.when(attempts >= max_retry, "Failed").otherwise("Pending"), attempts, s["sent_at"], r["message"], applied)
        return F.when(s["status"] != "Pending", s).when(r["delivered"], sent).otherwise(failed)

    start = _state(*[F.col("state")[c] for c in DELIVERY])
    return per_row.select("notification_id", F.aggregate("reports", start, one).alias("s")).select("notification_id", "s.*")


def delivered_outbox(db: Snapshot, states: DataFrame) -> DataFrame:
    """The outbox of ``db`` with the last of the ``states`` that batches left of each notification."""
    latest = latest_per_key(states, ["notification_id"], ["batch"], list(DELIVERY)).select(
        "notification_id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_{c}") for c in DELIVERY])
    joined = db.notification_queue.join(latest, "notification_id", "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in DELIVERY else F.col(c)
                           for c in SCHEMAS["notification_queue"].fieldNames()])


def report_batch_writer(db: Snapshot, tables: BatchTables, max_retry: int = 3):
    """A ``foreachBatch`` function that applies the reports of each micro-batch once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        last = tables.last()
        if last and last.batch >= batch_id:
            return
        batch = batch.persist()
        ids = batch.select("notification_id").distinct()
        stored = db.notification_queue.select("notification_id", *[c for c in DELIVERY if c != "applied"]).join(ids, "notification_id", "left_semi")
        earlier = tables.read("states", STATE).join(ids, "notification_id", "left_semi").select("batch", "notification_id", *DELIVERY)
        untouched = stored.select(F.lit(-1).cast("long").alias("batch"), "*", F.array().cast("array<long>").alias("applied"))
        known = untouched.unionByName(earlier)
        state = latest_per_key(known, ["notification_id"], ["batch"], list(DELIVERY))
        tables.write(batch_id, None, states=apply_reports(state, batch, max_retry))
        batch.unpersist()

    return write
