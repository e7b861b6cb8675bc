"""What passengers are owed after a cancellation: another seat, or their money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import clock
from seatwise.operators.ids import unused_id
from seatwise.operators.ranking import row_number_in_buckets
from seatwise.sources.schemas import SCHEMAS
from seatwise.sources.sinks import JobOutput
from seatwise.sources.snapshot import Snapshot

ROUTE_DAY = ["from_city_id", "to_city_id", "departure_date"]


def rebook_cancelled_trips(db: Snapshot, as_of=None) -> JobOutput:
    """Move passengers of cancelled future trips to free seats on other trips of the same route and day.

    Within a route and day the n-th passenger, by booking time, gets the n-th free seat, by departure. Both are
    numbered in pieces (an hour of bookings, a trip's seats), so that no task sorts a whole route.
    """
    departure = clock.at_time_of_day(F.col("departure_date"), F.col("departure_time"))
    trips = db.trips.where(departure > clock.ts_lit(as_of)).select("trip_id", *ROUTE_DAY, "departure_time", "status")
    live = db.reservations.where("status <> 'Cancelled'")
    stranded = live.select("reservation_id", "trip_id", "seat_id", "reservation_date").join(trips.where("status = 0"), "trip_id")
    stranded = row_number_in_buckets(
        stranded, ROUTE_DAY, [F.col("reservation_date"), F.col("reservation_id")],
        [(F.date_trunc("hour", "reservation_date"), False)], "nth")
    free = db.trip_seats.where("not is_reserved").join(live.select("trip_id", "seat_id"), ["trip_id", "seat_id"], "left_anti").join(
        trips.where("status = 1"), "trip_id")
    free = row_number_in_buckets(
        free, ROUTE_DAY, [F.col("trip_seat_id")], [(F.col("departure_time"), False), (F.col("trip_id"), False)], "nth").select(
        *ROUTE_DAY, "nth", F.col("trip_id").alias("new_trip_id"), F.col("seat_id").alias("new_seat_id"))
    placed = stranded.join(free, [*ROUTE_DAY, "nth"], "left")
    result = placed.select("reservation_id", F.col("trip_id").alias("old_trip_id"), "new_trip_id", "new_seat_id")

    moved = placed.where("new_trip_id is not null")
    seats = moved.select(F.col("new_trip_id").alias("trip_id"), F.col("new_seat_id").alias("seat_id"), F.lit(True).alias("_taken")).unionByName(
        moved.select("trip_id", "seat_id", F.lit(False).alias("_taken")).distinct())
    inventory = db.trip_seats.join(seats, ["trip_id", "seat_id"], "left").withColumn(
        "reserved_at", F.when(F.col("_taken"), clock.ts_lit(as_of)).when(F.col("_taken").isNull(), F.col("reserved_at"))).withColumn(
        "is_reserved", F.coalesce("_taken", "is_reserved"))
    new = moved.select("reservation_id", "new_trip_id", "new_seat_id")
    reservations = db.reservations.join(new, "reservation_id", "left").withColumn(
        "trip_id", F.coalesce("new_trip_id", "trip_id")).withColumn("seat_id", F.coalesce("new_seat_id", "seat_id"))
    return JobOutput(result, tables={"reservations": reservations.select(*SCHEMAS["reservations"].fieldNames()),
                                     "trip_seats": inventory.select(*SCHEMAS["trip_seats"].fieldNames())}, shared=[placed])


def refund_cancellations(db: Snapshot, as_of=None) -> JobOutput:
    """Pay back, once, what cancelled reservations were charged, double charges included.

    A refund is a payment of its own, so a second run finds it and refunds nothing.
    """
    now = clock.ts_lit(as_of)
    done = F.col("status") == "Completed"
    charged = db.payments.groupBy("reservation_id").agg(
        F.sum(F.when(done, F.col("amount"))).alias("amount"), F.count_if(done).alias("charges"),
        F.max_by(F.struct("payment_method"), F.when(done, F.struct("payment_date", "payment_id"))).alias("_latest"),
        F.count_if(F.col("status") == "Refunded").alias("_refunds")).where("amount > 0 and _refunds = 0")
    refunds = db.reservations.where("status = 'Cancelled'").select("reservation_id", "user_id").join(charged, "reservation_id").select(
        "reservation_id", "user_id", F.col("amount").cast("decimal(18,2)").alias("amount"), "charges",
        F.col("_latest.payment_method").alias("payment_method"), now.alias("refunded_at"))
    paid_back = refunds.select("reservation_id", F.lit(True).alias("_back"))
    reservations = db.reservations.join(paid_back, "reservation_id", "left").withColumn(
        "payment_status", F.when(F.col("_back"), F.lit("Refunded")).otherwise(F.col("payment_status"))).drop("_back")
    payments = refunds.select(
        unused_id(db, "payments", "payment_id", F.col("reservation_id")).alias("payment_id"), "reservation_id",
        F.col("amount").cast("decimal(10,2)").alias("amount"), F.col("refunded_at").alias("payment_date"), "payment_method",
        F.lit("Refunded").alias("status"), F.lit(None).cast("string").alias("transaction_ref"))
    log = payments.select(
        "payment_id", F.lit("Created").alias("action"), F.lit(None).cast("string").alias("old_status"), F.col("status").alias("new_status"),
        F.concat(F.lit("Refund: "), F.col("amount").cast("string")).alias("description"), F.col("payment_date").alias("log_date"))
    return JobOutput(refunds, tables={"reservations": reservations.select(*SCHEMAS["reservations"].fieldNames())},
                     appends={"payments": payments, "payment_logs": log}, shared=[refunds])


def rebook_cancelled_trips_job(spark: SparkSession, path: str) -> DataFrame:
    return rebook_cancelled_trips(Snapshot(spark, path)).result


def refund_cancellations_job(spark: SparkSession, path: str) -> DataFrame:
    return refund_cancellations(Snapshot(spark, path)).result
