"""Per-user statistics: spend, trips, fares, destinations, recent trips, monthly spend, buckets.

Payments are first reduced to one row per reservation; reservations (with that
summary) are then reduced to one row per user or per (user, trip) before they
meet the users table.  Ranking per user uses ``min_by``/``max_by`` (partially
aggregated) or a limited window, never a sort of a whole user's history.

Three definitions of revenue coexist on purpose: total spend counts Completed
payments on any reservation, trip count and average fare only those on live
reservations, and the paid-basis figures look at live reservations marked Paid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import clock
from seatwise.operators.ranking import top_k_per_key
from seatwise.sources.schemas import TOTAL
from seatwise.sources.snapshot import Snapshot


def mean_cents(sum_amount: Column, count: Column) -> Column:
    """Exact mean of money values rounded to cents, halves away from zero.

    Works on integer cents so that no intermediate rounding can move a value
    across a half-cent boundary, whatever the number of payments.
    """
    cents = (sum_amount * 100).cast("decimal(38,0)")
    x = F.abs(cents) * 2 + count
    y = (count * 2).cast("decimal(38,0)")
    rounded = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when(cents < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, (signed / 100).cast(TOTAL))


def _payments_per_reservation(db: Snapshot) -> DataFrame:
    return (
        db.payments.where(F.col("status") == "Completed")
        .groupBy("reservation_id")
        .agg(F.count("*").alias("n_completed"), F.sum("amount").alias("completed_amount"))
    )


def _reservation_facts(db: Snapshot) -> DataFrame:
    """Reservations with their Completed-payment summary and the trip's date and destination."""
    trips = db.trips.select("trip_id", "departure_date", "departure_time", "to_city_id", "price")
    df = (
        db.reservations.select("reservation_id", "user_id", "trip_id", "status", "payment_status")
        .join(_payments_per_reservation(db), "reservation_id", "left")
        .join(trips, "trip_id", "left")
        .withColumn("n_completed", F.coalesce(F.col("n_completed"), F.lit(0)))
    )
    live = F.col("status") != "Cancelled"
    return df.withColumn("live", live).withColumn(
        "settled", live & ((F.col("payment_status") == "Paid") | (F.col("n_completed") > 0))
    )


# ------------------------------------------------------------- simple measures

def user_total_spend(db: Snapshot) -> DataFrame:
    """Sum of Completed payments per user, cancelled reservations included."""
    spend = (
        db.reservations.select("reservation_id", "user_id")
        .join(_payments_per_reservation(db), "reservation_id")
        .groupBy("user_id")
        .agg(F.sum("completed_amount").alias("s"))
    )
    return db.users.select("user_id").join(spend, "user_id", "left").select(
        "user_id", F.coalesce(F.col("s"), F.lit(0)).cast(TOTAL).alias("total_spend")
    )


USER_TOTAL_SPEND_SQL = """
SELECT u.user_id,
       (SELECT CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) FROM payments p JOIN reservations r
          ON r.reservation_id = p.reservation_id WHERE r.user_id = u.user_id AND p.status = 'Completed') AS total_spend
FROM users u
"""


def user_trip_count(db: Snapshot) -> DataFrame:
    """Distinct trips among a user's live reservations that have a Completed payment."""
    paid = db.payments.where(F.col("status") == "Completed").select("reservation_id")
    trips = (
        db.reservations.where(F.col("status") != "Cancelled")
        .join(paid, "reservation_id", "left_semi")
        .select("user_id", "trip_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count("*").alias("n"))
    )
    return db.users.select("user_id").join(trips, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("trip_count")
    )


USER_TRIP_COUNT_SQL = """
SELECT u.user_id,
       (SELECT COUNT(DISTINCT r.trip_id) FROM reservations r WHERE r.user_id = u.user_id AND r.status <> 'Cancelled'
          AND EXISTS (SELECT 1 FROM payments p WHERE p.reservation_id = r.reservation_id AND p.status = 'Completed')) AS trip_count
FROM users u
"""


def user_average_fare(db: Snapshot) -> DataFrame:
    """Mean Completed payment on live reservations, rounded to cents; 0.00 when none."""
    fares = (
        db.reservations.where(F.col("status") != "Cancelled").select("reservation_id", "user_id")
        .join(_payments_per_reservation(db), "reservation_id")
        .groupBy("user_id")
        .agg(F.sum("completed_amount").alias("s"), F.sum("n_completed").alias("n"))
    )
    return db.users.select("user_id").join(fares, "user_id", "left").select(
        "user_id", F.coalesce(mean_cents(F.col("s"), F.col("n")), F.lit(0).cast(TOTAL)).alias("average_fare")
    )


def _mean_cents_sql(amount: str) -> str:
    s = f"SUM(CAST(ROUND({amount} * 100) AS HUGEINT))"
    return (f"CAST(CASE WHEN COUNT({amount}) = 0 THEN 0 ELSE SIGN({s}) * ((2 * ABS({s}) + COUNT({amount})) // "
            f"(2 * COUNT({amount}))) END AS DECIMAL(18,2)) / 100")


USER_AVERAGE_FARE_SQL = f"""
SELECT u.user_id,
       CAST((SELECT {_mean_cents_sql('p.amount')} FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
          WHERE r.user_id = u.user_id AND r.status <> 'Cancelled' AND p.status = 'Completed') AS DECIMAL(18,2)) AS average_fare
FROM users u
"""


def user_top_destination(db: Snapshot) -> DataFrame:
    """Most frequent destination among settled reservations; ties by city name, then id."""
    facts = _reservation_facts(db).where(F.col("settled") & F.col("to_city_id").isNotNull())
    per_city = (
        facts.groupBy("user_id", F.col("to_city_id").alias("city_id"))
        .agg(F.count("*").alias("reservations"))
        .join(db.cities.select("city_id", "city_name"), "city_id")
    )
    best = F.min_by(
        F.struct("city_id", "city_name", "reservations"),
        F.struct((-F.col("reservations")).alias("n"), F.col("city_name"), F.col("city_id")),
    )
    return per_city.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", "b.city_id", "b.city_name", F.col("b.reservations").cast("bigint").alias("reservations")
    )


# ------------------------------------------------------------------ user stats

def _view_stats(db: Snapshot, as_of=None) -> DataFrame:
    """Per-user aggregates behind the statistics view (all users with reservations)."""
    now = clock.ts_lit(as_of)
    facts = _reservation_facts(db)
    dep_midnight = F.col("departure_date").cast("timestamp_ntz")
    settled = F.col("settled")
    live_paid = F.col("live") & (F.col("n_completed") > 0)
    return facts.groupBy("user_id").agg(
        F.sum("completed_amount").alias("spend_all"),
        F.count_distinct(F.when(live_paid, F.col("trip_id"))).alias("trips_live_paid"),
        F.sum(F.when(F.col("live"), F.col("completed_amount"))).alias("fare_sum"),
        F.sum(F.when(F.col("live"), F.col("n_completed"))).alias("fare_n"),
        F.count_if(settled & (dep_midnight >= now)).alias("future_reservations"),
        F.count_if(settled & (dep_midnight < now)).alias("past_reservations"),
        F.max(F.when(settled, F.col("departure_date"))).alias("last_departure"),
        F.count("*").alias("total_reservations"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled_reservations"),
    )


def user_stats(db: Snapshot, as_of=None) -> DataFrame:
    """Statistics per active user (status 1)."""
    stats = _view_stats(db, as_of)
    top = user_top_destination(db).select("user_id", F.col("city_name").alias("top_destination"))
    users = db.users.where(F.col("status") == 1).select("user_id", "full_name", "created_at")
    j = users.join(stats, "user_id", "left").join(top, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "user_id",
        "full_name",
        F.coalesce(F.col("spend_all"), F.lit(0)).cast(TOTAL).alias("total_spend"),
        F.coalesce(F.col("trips_live_paid"), zero).cast("bigint").alias("trip_count"),
        F.coalesce(mean_cents(F.col("fare_sum"), F.col("fare_n")), F.lit(0).cast(TOTAL)).alias("average_fare"),
        "top_destination",
        F.coalesce(F.col("future_reservations"), zero).cast("bigint").alias("future_reservations"),
        F.coalesce(F.col("past_reservations"), zero).cast("bigint").alias("past_reservations"),
        "last_departure",
        F.coalesce(F.col("total_reservations"), zero).cast("bigint").alias("total_reservations"),
        F.coalesce(F.col("cancelled_reservations"), zero).cast("bigint").alias("cancelled_reservations"),
        "created_at",
    )


def _paid_stats(db: Snapshot, as_of=None) -> DataFrame:
    """Per-user figures over live Paid reservations, aggregated at (user, trip) grain first."""
    today = clock.date_lit(as_of)
    facts = _reservation_facts(db)
    basis = facts.where(F.col("live") & (F.col("payment_status") == "Paid"))
    per_trip = basis.groupBy("user_id", "trip_id").agg(
        F.count("*").alias("n_res"),
        F.sum("completed_amount").alias("pay_sum"),
        F.sum("n_completed").alias("pay_n"),
        F.first("price", ignorenulls=True).alias("price"),
        F.first("departure_date", ignorenulls=True).alias("departure_date"),
    )
    per_user = per_trip.groupBy("user_id").agg(
        F.sum("pay_sum").alias("pay_sum"),
        F.sum("pay_n").alias("pay_n"),
        F.sum(F.col("price") * F.col("n_res")).alias("price_sum"),
        F.sum("price").alias("trip_price_sum"),
        F.count("price").alias("trip_price_n"),
        F.count("*").alias("trips_all"),
        F.count_if(F.col("departure_date") >= today).alias("trips_future"),
        F.count_if(F.col("departure_date") < today).alias("trips_past"),
    )
    live = facts.where(F.col("live")).groupBy("user_id").agg(F.count("*").alias("live_reservations"))
    return per_user.join(live, "user_id", "full")


def user_paid_stats(db: Snapshot, as_of=None) -> DataFrame:
    """Paid-basis statistics per user, falling back to trip prices when payment rows are missing."""
    j = db.users.select("user_id").join(_paid_stats(db, as_of), "user_id", "left")
    return j.select(*_paid_columns())


def _paid_columns() -> list[Column]:
    zero = F.lit(0).cast("bigint")
    pay_sum = F.coalesce(F.col("pay_sum"), F.lit(0))
    spend = F.when(pay_sum == 0, F.coalesce(F.col("price_sum"), F.lit(0))).otherwise(pay_sum).cast(TOTAL)
    average = F.coalesce(
        F.when(F.coalesce(F.col("pay_n"), F.lit(0)) > 0, mean_cents(F.col("pay_sum"), F.col("pay_n")))
        .otherwise(mean_cents(F.col("trip_price_sum"), F.col("trip_price_n"))),
        F.lit(0).cast(TOTAL),
    )
    return [
        F.col("user_id"),
        spend.alias("spend"),
        average.alias("average"),
        F.coalesce(F.col("trips_all"), zero).cast("bigint").alias("trips_all"),
        F.coalesce(F.col("trips_future"), zero).cast("bigint").alias("trips_future"),
        F.coalesce(F.col("trips_past"), zero).cast("bigint").alias("trips_past"),
        F.coalesce(F.col("live_reservations"), zero).cast("bigint").alias("live_reservations"),
    ]


def user_stats_resolved(db: Snapshot, as_of=None) -> DataFrame:
    """The statistics as served: view figures, replaced by paid-basis ones when spend or average is zero."""
    view = user_stats(db, as_of).drop("full_name", "created_at")
    paid = db.users.select("user_id").join(_paid_stats(db, as_of), "user_id", "left").select(*_paid_columns())
    users = db.users.select("user_id", "status")
    j = users.join(view, "user_id", "left").join(paid.drop("live_reservations"), "user_id", "left")
    active = F.col("status") == 1
    swap = active & ((F.col("total_spend") == 0) | (F.col("average_fare") == 0)) & (F.col("total_reservations") > 0)
    zero = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(TOTAL)

    def pick(view_col: str, paid_col: str, zero_value: Column) -> Column:
        return F.when(~active, zero_value).when(swap, F.col(paid_col)).otherwise(F.col(view_col))

    return j.select(
        "user_id",
        pick("total_spend", "spend", zero_money).alias("total_spend"),
        pick("trip_count", "trips_all", zero).alias("trip_count"),
        pick("average_fare", "average", zero_money).alias("average_fare"),
        F.when(active, F.col("top_destination")).alias("top_destination"),
        pick("future_reservations", "trips_future", zero).alias("future_reservations"),
        pick("past_reservations", "trips_past", zero).alias("past_reservations"),
        F.when(active, F.col("last_departure")).alias("last_departure"),
        F.when(active, F.col("total_reservations")).otherwise(zero).alias("total_reservations"),
        F.when(active, F.col("cancelled_reservations")).otherwise(zero).alias("cancelled_reservations"),
    )


# ----------------------------------------------------------------- recent trips

def user_recent_trips(db: Snapshot, k: int = 10) -> DataFrame:
    """Each user's k rows with the latest departures (one row per Completed payment)."""
    pay = db.payments.where(F.col("status") == "Completed").select("reservation_id", "payment_id", "amount")
    rows = (
        db.reservations.select("reservation_id", "user_id", "trip_id", "status")
        .join(db.trips.select("trip_id", "departure_date", "departure_time"), "trip_id")
        .join(pay, "reservation_id", "left")
    )
    order = [F.col("departure_date").desc(), F.col("departure_time").desc(),
             F.col("reservation_id").desc(), F.col("payment_id").desc_nulls_last()]
    return top_k_per_key(rows, ["user_id"], order, k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "reservation_id", "trip_id",
        "departure_date", "departure_time", "status", "amount",
    )


USER_RECENT_TRIPS_SQL = """
WITH x AS (
  SELECT r.user_id, r.reservation_id, r.trip_id, t.departure_date, t.departure_time, r.status, p.amount,
         ROW_NUMBER() OVER (PARTITION BY r.user_id ORDER BY t.departure_date DESC, t.departure_time DESC,
                            r.reservation_id DESC, p.payment_id DESC NULLS LAST) AS rank
  FROM reservations r JOIN trips t ON t.trip_id = r.trip_id
  LEFT JOIN payments p ON p.reservation_id = r.reservation_id AND p.status = 'Completed')
SELECT user_id, CAST(rank AS INTEGER) AS rank, reservation_id, trip_id, departure_date, departure_time, status, amount
FROM x WHERE rank <= 10
"""


# ---------------------------------------------------------------- monthly spend

def user_monthly_spend(db: Snapshot, as_of=None, months: int = 12) -> DataFrame:
    """Completed payments since ``months`` calendar months before ``as_of``, per user and month."""
    since = clock.minus_months(clock.ts_lit(as_of), months)
    per_res = (
        db.payments.where((F.col("status") == "Completed") & (F.col("payment_date") >= since))
        .groupBy("reservation_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month"))
        .agg(F.sum("amount").alias("total"))
    )
    return (
        per_res.join(db.reservations.select("reservation_id", "user_id"), "reservation_id")
        .groupBy("user_id", "year", "month")
        .agg(F.sum("total").cast(TOTAL).alias("total"), F.count("*").alias("reservations"))
        .select("user_id", F.col("year").cast("int"), F.col("month").cast("int"), "total", "reservations")
    )


USER_MONTHLY_SPEND_SQL = """
SELECT r.user_id, CAST(YEAR(p.payment_date) AS INTEGER) AS year, CAST(MONTH(p.payment_date) AS INTEGER) AS month,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total, COUNT(DISTINCT p.reservation_id) AS reservations
FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
WHERE p.status = 'Completed' AND p.payment_date >= TIMESTAMP '2025-07-01 12:00:00'
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------- reservation buckets

def reservation_buckets(db: Snapshot) -> DataFrame:
    """Per-user counts and ascending id lists of pending, cancelled, paid and purchased bookings.

    The id lists are the requested output, so a user's lists are as long as the
    user's history; ``collect_list`` is partially aggregated before the shuffle.
    """
    r = db.reservations
    pending = (F.col("status") == "Reserved") & (F.col("payment_status") == "Pending")
    cancelled = F.col("status") == "Cancelled"
    paid = (F.col("payment_status") == "Paid") & (F.col("status") != "Cancelled")
    purchased_cancelled = (F.col("payment_status") == "Paid") & (F.col("status") == "Cancelled")
    aggs = []
    for name, cond in (("pending", pending), ("cancelled", cancelled), ("paid", paid),
                       ("purchased_cancelled", purchased_cancelled)):
        aggs.append(F.count_if(cond).alias(f"{name}_count"))
        aggs.append(F.array_sort(F.collect_list(F.when(cond, F.col("reservation_id")))).alias(f"{name}_ids"))
    return r.groupBy("user_id").agg(*aggs)


RESERVATION_BUCKETS_SQL = """
SELECT user_id,
  COUNT(*) FILTER (WHERE status = 'Reserved' AND payment_status = 'Pending') AS pending_count,
  COALESCE(LIST(reservation_id ORDER BY reservation_id) FILTER (WHERE status = 'Reserved' AND payment_status = 'Pending'), []) AS pending_ids,
  COUNT(*) FILTER (WHERE status = 'Cancelled') AS cancelled_count,
  COALESCE(LIST(reservation_id ORDER BY reservation_id) FILTER (WHERE status = 'Cancelled'), []) AS cancelled_ids,
  COUNT(*) FILTER (WHERE payment_status = 'Paid' AND status <> 'Cancelled') AS paid_count,
  COALESCE(LIST(reservation_id ORDER BY reservation_id) FILTER (WHERE payment_status = 'Paid' AND status <> 'Cancelled'), []) AS paid_ids,
  COUNT(*) FILTER (WHERE payment_status = 'Paid' AND status = 'Cancelled') AS purchased_cancelled_count,
  COALESCE(LIST(reservation_id ORDER BY reservation_id) FILTER (WHERE payment_status = 'Paid' AND status = 'Cancelled'), []) AS purchased_cancelled_ids
FROM reservations GROUP BY user_id
"""


# ------------------------------------------------------------------------ jobs

def user_total_spend_job(spark: SparkSession, path: str) -> DataFrame:
    return user_total_spend(Snapshot(spark, path))


def user_trip_count_job(spark: SparkSession, path: str) -> DataFrame:
    return user_trip_count(Snapshot(spark, path))


def user_average_fare_job(spark: SparkSession, path: str) -> DataFrame:
    return user_average_fare(Snapshot(spark, path))


def user_top_destination_job(spark: SparkSession, path: str) -> DataFrame:
    return user_top_destination(Snapshot(spark, path))


def user_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return user_stats(Snapshot(spark, path))


def user_paid_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return user_paid_stats(Snapshot(spark, path))


def user_stats_resolved_job(spark: SparkSession, path: str) -> DataFrame:
    return user_stats_resolved(Snapshot(spark, path))


def user_recent_trips_job(spark: SparkSession, path: str) -> DataFrame:
    return user_recent_trips(Snapshot(spark, path))


def user_monthly_spend_job(spark: SparkSession, path: str) -> DataFrame:
    return user_monthly_spend(Snapshot(spark, path))


def reservation_buckets_job(spark: SparkSession, path: str) -> DataFrame:
    return reservation_buckets(Snapshot(spark, path))


# ----------------------------------------------------------------- user report

def user_report(db: Snapshot, as_of=None, k: int = 10, months: int = 12) -> DataFrame:
    """One nested record per active user: the statistics, the k latest trips and the monthly spend.

    Both lists are bounded per user (k trips, one entry per month of the
    window), so collecting them per user stays small.
    """
    stats = user_stats(db, as_of)
    trips = user_recent_trips(db, k).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "reservation_id", "trip_id", "departure_date", "departure_time",
                                             "status", "amount"))).alias("recent_trips")
    )
    spend = user_monthly_spend(db, as_of, months).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("year", "month", "total", "reservations")), asc=False).alias("monthly_spend")
    )
    empty_trips = F.array().cast(
        "array<struct<rank:int,reservation_id:bigint,trip_id:bigint,departure_date:date,departure_time:int,"
        "status:string,amount:decimal(10,2)>>"
    )
    empty_spend = F.array().cast("array<struct<year:int,month:int,total:decimal(18,2),reservations:bigint>>")
    return stats.join(trips, "user_id", "left").join(spend, "user_id", "left").select(
        *stats.columns,
        F.coalesce(F.col("recent_trips"), empty_trips).alias("recent_trips"),
        F.coalesce(F.col("monthly_spend"), empty_spend).alias("monthly_spend"),
    )


def user_report_job(spark: SparkSession, path: str) -> DataFrame:
    return user_report(Snapshot(spark, path))
