"""Stored rows that disagree with one another, brought into line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.text import turkish_lower
from seatwise.plans.quality import SEED_REASONS
from seatwise.sources.schemas import SCHEMAS
from seatwise.sources.sinks import JobOutput
from seatwise.sources.snapshot import Snapshot


def merge_reasons(db: Snapshot) -> JobOutput:
    """Cancellation reasons that say the same become one, that with the lowest id, and bookings point to it.

    Texts say the same if they differ only in white space and in case, by Turkish rules. Standard reasons that the
    table lacks are added first. A blank or missing text says nothing: it isn't kept, and bookings that name it are
    left without a reason. Ids that only bookings name stay as they are.
    """
    standard = db.spark.createDataFrame(list(SEED_REASONS), "reason_id long, reason_text string")
    stored = db.cancellation_reasons.select("reason_id", "reason_text")
    reasons = stored.unionByName(standard.join(stored, "reason_id", "left_anti"))
    text = F.trim(F.regexp_replace("reason_text", r"[ \t-\r]+", " "))
    tidied = reasons.select("reason_id", F.when(text != "", text).alias("_text")).withColumn("_said", turkish_lower(F.col("_text")))
    kept = tidied.where("_said is not null").groupBy("_said").agg(F.min(F.struct("reason_id", "_text")).alias("_kept"))
    named = db.reservations.groupBy(F.col("cancel_reason_id").alias("reason_id")).agg(F.count("*").alias("_n"))
    result = tidied.join(kept, "_said", "left").join(named, "reason_id", "left").select(
        "reason_id", F.col("_kept.reason_id").alias("kept_id"), F.col("_kept._text").alias("reason_text"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("reservations"))

    moves = result.where("not reason_id <=> kept_id").select(F.col("reason_id").alias("cancel_reason_id"), "kept_id", F.lit(True).alias("_moves"))
    reservations = db.reservations.join(moves, "cancel_reason_id", "left").withColumn(
        "cancel_reason_id", F.when(F.col("_moves"), F.col("kept_id")).otherwise(F.col("cancel_reason_id")))
    return JobOutput(result, tables={"cancellation_reasons": result.where("reason_id = kept_id").select("reason_id", "reason_text"),
                                     "reservations": reservations.select(*SCHEMAS["reservations"].fieldNames())}, shared=[result])


def reconcile_payments(db: Snapshot) -> JobOutput:
    """Live bookings that disagree with their payments: charged more than once, paid without money, or paid but not marked so.

    The earliest completed payment is due; refunds count against the others. Bookings with a completed payment that
    are still Pending become Paid. Money that is owed either way is only listed, so it is listed again by the next run.
    """
    done, zero = F.col("status") == "Completed", F.lit(0).cast("decimal(18,2)")
    money = db.payments.groupBy("reservation_id").agg(
        F.sum(F.when(done, F.col("amount"))).alias("_charged"), F.count_if(done).alias("_charges"),
        F.min_by("amount", F.when(done, F.struct("payment_date", "payment_id"))).alias("_due"),
        F.sum(F.when(F.col("status") == "Refunded", F.col("amount"))).alias("_refunded"))
    paid = F.coalesce(F.col("_charges"), F.lit(0)) > 0
    surplus = F.greatest(F.col("_charged") - F.col("_due") - F.coalesce("_refunded", zero), zero)
    checked = db.reservations.where("status <> 'Cancelled'").join(money, "reservation_id", "left").join(
        db.trips.select("trip_id", "price"), "trip_id", "left").select(
        "reservation_id", "user_id", F.when((F.col("payment_status") == "Pending") & paid, "Paid").otherwise(F.col("payment_status")).alias("payment_status"),
        F.coalesce(surplus, zero).cast("decimal(18,2)").alias("surplus"),
        F.coalesce(F.when((F.col("payment_status") == "Paid") & ~paid, F.col("price")), zero).cast("decimal(18,2)").alias("missing"),
        ((F.col("payment_status") == "Pending") & paid).alias("_corrected"))
    found = checked.where("surplus > 0 or missing > 0 or _corrected")
    corrected = found.where("_corrected").select("reservation_id", F.col("payment_status").alias("_new"))
    reservations = db.reservations.join(corrected, "reservation_id", "left").withColumn("payment_status", F.coalesce("_new", "payment_status"))
    return JobOutput(found.drop("_corrected"), tables={"reservations": reservations.select(*SCHEMAS["reservations"].fieldNames())})


def merge_reasons_job(spark: SparkSession, path: str) -> DataFrame:
    return merge_reasons(Snapshot(spark, path)).result


def reconcile_payments_job(spark: SparkSession, path: str) -> DataFrame:
    return reconcile_payments(Snapshot(spark, path)).result
