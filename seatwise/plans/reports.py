"""Management reports: route revenue, dashboards, daily takings, company figures, occupancy.

Every report aggregates each fact table at its own grain before it is joined
to the dimensions, so the large tables (inventory, reservations, payments) are
reduced by partial aggregation on the map side and only small per-trip or
per-reservation summaries cross the join shuffles.  Small dimension tables
(cities, vehicles) are left to the planner, which broadcasts them when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import clock
from seatwise.functions.money import total
from seatwise.functions.text import contains_ci
from seatwise.operators.ranking import one_row
from seatwise.sources.schemas import ROLE_COMPANY, TOTAL
from seatwise.sources.snapshot import Snapshot


def _completed_per_reservation(payments: DataFrame) -> DataFrame:
    """Completed payments reduced to one row per reservation: count and sum."""
    return (
        payments.where(F.col("status") == "Completed")
        .groupBy("reservation_id")
        .agg(F.count("*").alias("n_completed"), F.sum("amount").alias("completed_amount"))
    )


# ---------------------------------------------------------------- route revenue

def route_revenue(db: Snapshot, reservations: DataFrame | None = None) -> DataFrame:
    """Revenue per (origin, destination, vehicle type) over live reservations.

    Each live reservation contributes one row per Completed payment, or one
    unpaid row when it has none: ``sales_count`` counts those rows, ``revenue``
    sums the amounts and ``average_payment`` averages the paid rows.
    """
    res = db.reservations if reservations is None else reservations
    per_trip = (
        res.where(F.col("status") != "Cancelled")
        .select("reservation_id", "trip_id")
        .join(_completed_per_reservation(db.payments), "reservation_id", "left")
        .groupBy("trip_id")
        .agg(
            F.sum(F.greatest(F.coalesce(F.col("n_completed"), F.lit(0)), F.lit(1))).alias("rows"),
            F.sum("n_completed").alias("paid_rows"),
            F.sum("completed_amount").alias("amount"),
        )
    )
    cities = db.cities
    trips = (
        db.trips.select("trip_id", "vehicle_id", "from_city_id", "to_city_id")
        .join(cities.select(F.col("city_id").alias("from_city_id"), F.col("city_name").alias("from_city")), "from_city_id")
        .join(cities.select(F.col("city_id").alias("to_city_id"), F.col("city_name").alias("to_city")), "to_city_id")
        .join(db.vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
    )
    grouped = (
        per_trip.join(trips, "trip_id")
        .groupBy("from_city", "to_city", "vehicle_type")
        .agg(
            F.sum("rows").alias("sales_count"),
            total(F.col("amount")).alias("revenue"),
            F.sum("paid_rows").alias("paid_rows"),
            F.sum("amount").alias("amount"),
        )
    )
    return grouped.select(
        F.concat(F.col("from_city"), F.lit(" - "), F.col("to_city")).alias("route"),
        "from_city",
        "to_city",
        "vehicle_type",
        F.col("sales_count").cast("bigint").alias("sales_count"),
        "revenue",
        F.when(F.col("paid_rows") > 0, F.col("amount").cast("double") / F.col("paid_rows")).alias("average_payment"),
    )


def route_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    return route_revenue(Snapshot(spark, path))


# ------------------------------------------------------------------- dashboards

def dashboard_totals(db: Snapshot) -> DataFrame:
    """One row of all-time totals: users, reservations, trips and Completed revenue."""
    users = db.users.agg(
        F.count("*").alias("total_users"), F.count_if(F.col("status") == 1).alias("active_users")
    )
    res = db.reservations.agg(
        F.count("*").alias("total_reservations"),
        F.count_if(F.col("status") != "Cancelled").alias("live_reservations"),
    )
    trips = db.trips.agg(
        F.count("*").alias("total_trips"), F.count_if(F.col("status") == 1).alias("active_trips")
    )
    revenue = db.payments.where(F.col("status") == "Completed").agg(total(F.col("amount")).alias("total_revenue"))
    return one_row(users, res, trips, revenue)


def dashboard_totals_job(spark: SparkSession, path: str) -> DataFrame:
    return dashboard_totals(Snapshot(spark, path))


def dashboard_today(db: Snapshot, as_of=None) -> DataFrame:
    """One row of today's activity at ``as_of``."""
    now, today = clock.ts_lit(as_of), clock.date_lit(as_of)
    users = db.users.agg(F.count_if(F.col("status") == 1).alias("active_users"))
    trips = db.trips.agg(
        F.count_if((F.col("status") == 1) & (F.col("departure_date") >= today)).alias("upcoming_trips")
    )
    reserved = db.reservations.where(F.col("status") == "Reserved").select("reservation_id").distinct()
    takings = (
        db.payments.where(F.to_date("payment_date") == today)
        .join(reserved, "reservation_id", "left_semi")
        .agg(total(F.col("amount")).alias("today_takings"))
    )
    open_res = db.reservations.agg(F.count_if(F.col("status") == "Reserved").alias("reserved_reservations"))
    recent = db.payments.agg(
        F.count_if(F.col("payment_date") >= now - F.expr("INTERVAL 24 HOURS")).alias("recent_payments")
    )
    return one_row(users, trips, takings, open_res, recent)


def dashboard_today_job(spark: SparkSession, path: str) -> DataFrame:
    return dashboard_today(Snapshot(spark, path))


def admin_dashboard(db: Snapshot, as_of=None) -> DataFrame:
    """The dashboard as served: the totals row merged with today's row."""
    totals = dashboard_totals(db)
    today = dashboard_today(db, as_of).drop("active_users")
    return one_row(totals, today)


def admin_dashboard_job(spark: SparkSession, path: str) -> DataFrame:
    return admin_dashboard(Snapshot(spark, path))


# ---------------------------------------------------------------- daily revenue

def daily_revenue(db: Snapshot, start_date=None, end_date=None) -> DataFrame:
    """Completed payments per day and payment method (NULL method is its own group)."""
    pay = db.payments.where(F.col("status") == "Completed").withColumn("day", F.to_date("payment_date"))
    if start_date is not None:
        pay = pay.where(F.col("day") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        pay = pay.where(F.col("day") <= F.lit(end_date).cast("date"))
    return pay.groupBy("day", "payment_method").agg(
        F.count("*").alias("payment_count"), F.sum("amount").cast(TOTAL).alias("revenue")
    )


DAILY_REVENUE_SQL = """
SELECT CAST(payment_date AS DATE) AS day, payment_method, COUNT(*) AS payment_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM payments WHERE status = 'Completed'
GROUP BY 1, 2
"""


def daily_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    return daily_revenue(Snapshot(spark, path))


# ---------------------------------------------------------------- company stats

_COMPANY_MEASURES = (
    "trips_total", "trips_active", "trips_cancelled", "reservations_live", "reservations_open",
    "reservations_cancelled", "revenue_total", "revenue_month", "vehicles_active", "buses_active",
    "trains_active", "occupancy_pct", "trips_new",
)


def company_measures(db: Snapshot, as_of=None) -> DataFrame:
    """The thirteen measures per company_id that owns at least one vehicle.

    Facts are reduced per trip (reservations, payments via their reservation,
    inventory), then per vehicle, then per company; no fact table row is
    joined to another fact table row.
    """
    now = clock.ts_lit(as_of)
    month_ago = clock.minus_months(now, 1)
    pay = (
        db.payments.where(F.col("status") == "Completed")
        .groupBy("reservation_id")
        .agg(
            F.sum("amount").alias("rev_total"),
            F.sum(F.when(F.col("payment_date") >= month_ago, F.col("amount"))).alias("rev_month"),
        )
    )
    res = (
        db.reservations.select("reservation_id", "trip_id", "status")
        .join(pay, "reservation_id", "left")
        .groupBy("trip_id")
        .agg(
            F.count_if(F.col("status") != "Cancelled").alias("res_live"),
            F.count_if(F.col("status").isin("Reserved", "Confirmed")).alias("res_open"),
            F.count_if(F.col("status") == "Cancelled").alias("res_cancelled"),
            F.sum("rev_total").alias("rev_total"),
            F.sum("rev_month").alias("rev_month"),
        )
    )
    inv = db.trip_seats.groupBy("trip_id").agg(
        F.count("*").alias("inv_all"), F.count_if(F.col("is_reserved")).alias("inv_reserved")
    )
    per_vehicle = (
        db.trips.select("trip_id", "vehicle_id", "status", "created_at")
        .join(res, "trip_id", "left")
        .join(inv, "trip_id", "left")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("trips_total"),
            F.count_if(F.col("status") == 1).alias("trips_active"),
            F.count_if(F.col("status") == 0).alias("trips_cancelled"),
            F.count_if(F.col("created_at") >= month_ago).alias("trips_new"),
            F.sum("res_live").alias("reservations_live"),
            F.sum("res_open").alias("reservations_open"),
            F.sum("res_cancelled").alias("reservations_cancelled"),
            F.sum("rev_total").alias("revenue_total"),
            F.sum("rev_month").alias("revenue_month"),
            F.sum(F.when(F.col("status") == 1, F.col("inv_all"))).alias("inv_all"),
            F.sum(F.when(F.col("status") == 1, F.col("inv_reserved"))).alias("inv_reserved"),
        )
    )
    vehicles = db.vehicles.where(F.col("company_id").isNotNull()).select(
        "vehicle_id", "company_id", "active", "vehicle_type"
    )
    agg = (
        vehicles.join(per_vehicle, "vehicle_id", "left")
        .groupBy("company_id")
        .agg(
            F.sum("trips_total").alias("trips_total"),
            F.sum("trips_active").alias("trips_active"),
            F.sum("trips_cancelled").alias("trips_cancelled"),
            F.sum("reservations_live").alias("reservations_live"),
            F.sum("reservations_open").alias("reservations_open"),
            F.sum("reservations_cancelled").alias("reservations_cancelled"),
            F.sum("revenue_total").alias("revenue_total"),
            F.sum("revenue_month").alias("revenue_month"),
            F.count_if(F.col("active")).alias("vehicles_active"),
            F.count_if(F.col("active") & (F.col("vehicle_type") == "Bus")).alias("buses_active"),
            F.count_if(F.col("active") & (F.col("vehicle_type") == "Train")).alias("trains_active"),
            F.sum("inv_all").alias("inv_all"),
            F.sum("inv_reserved").alias("inv_reserved"),
            F.sum("trips_new").alias("trips_new"),
        )
    )
    return agg


def _company_rows(ids: DataFrame, names: DataFrame, measures: DataFrame) -> DataFrame:
    joined = ids.join(names, "company_id", "left").join(measures, "company_id", "left")
    counts = [
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("trips_total", "trips_active", "trips_cancelled", "reservations_live",
                  "reservations_open", "reservations_cancelled")
    ]
    return joined.select(
        "company_id",
        "company_name",
        *counts,
        F.coalesce(F.col("revenue_total"), F.lit(0)).cast(TOTAL).alias("revenue_total"),
        F.coalesce(F.col("revenue_month"), F.lit(0)).cast(TOTAL).alias("revenue_month"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("vehicles_active", "buses_active", "trains_active")],
        F.when(F.col("inv_all") > 0, F.col("inv_reserved") * F.lit(100.0) / F.col("inv_all"))
        .otherwise(F.lit(0.0)).cast("double").alias("occupancy_pct"),
        F.coalesce(F.col("trips_new"), F.lit(0)).cast("bigint").alias("trips_new"),
    )


def company_stats(db: Snapshot, as_of=None) -> DataFrame:
    """Measures for every active company account (role 3, status 1)."""
    companies = db.users.where((F.col("role_id") == ROLE_COMPANY) & (F.col("status") == 1)).select(
        F.col("user_id").alias("company_id"), F.col("full_name").alias("company_name")
    )
    return _company_rows(companies.select("company_id"), companies, company_measures(db, as_of))


def company_stats_for(db: Snapshot, ids: DataFrame | None = None, as_of=None) -> DataFrame:
    """Measures for any requested ids; no role or status test, unknown ids get a NULL name.

    ``ids`` is a DataFrame with a ``company_id`` column; by default every owner
    named by a vehicle plus every company account.
    """
    if ids is None:
        ids = (
            db.vehicles.where(F.col("company_id").isNotNull()).select("company_id")
            .unionByName(db.users.where(F.col("role_id") == ROLE_COMPANY).select(F.col("user_id").alias("company_id")))
        )
    ids = ids.select("company_id").distinct()
    names = db.users.select(F.col("user_id").alias("company_id"), F.col("full_name").alias("company_name"))
    return _company_rows(ids, names, company_measures(db, as_of))


def company_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return company_stats(Snapshot(spark, path))


def company_stats_for_job(spark: SparkSession, path: str) -> DataFrame:
    return company_stats_for(Snapshot(spark, path))


# --------------------------------------------------------------- trip occupancy

def _inventory_per_trip(db: Snapshot) -> DataFrame:
    return db.trip_seats.groupBy("trip_id").agg(
        F.count("*").alias("inventory_seats"), F.count_if(F.col("is_reserved")).alias("sold_seats")
    )


def trip_occupancy(db: Snapshot, trip_ids: list[int] | None = None) -> DataFrame:
    """Inventory, sold and free seats per trip, with occupancy percent and band."""
    cities = db.cities
    trips = db.trips if trip_ids is None else db.trips.where(F.col("trip_id").isin(list(trip_ids)))
    df = (
        trips.select("trip_id", "vehicle_id", "from_city_id", "to_city_id", "price", "status")
        .join(cities.select(F.col("city_id").alias("from_city_id"), F.col("city_name").alias("from_city")), "from_city_id")
        .join(cities.select(F.col("city_id").alias("to_city_id"), F.col("city_name").alias("to_city")), "to_city_id")
        .join(db.vehicles.select("vehicle_id", "vehicle_type", "plate_or_code"), "vehicle_id")
        .join(_inventory_per_trip(db), "trip_id", "left")
    )
    inv = F.coalesce(F.col("inventory_seats"), F.lit(0)).cast("bigint")
    sold = F.coalesce(F.col("sold_seats"), F.lit(0)).cast("bigint")
    pct = F.when(inv > 0, sold * F.lit(100.0) / inv).otherwise(F.lit(0.0)).cast("double")
    return df.select(
        "trip_id", "from_city", "to_city", "vehicle_type", "plate_or_code", "price",
        inv.alias("inventory_seats"), sold.alias("sold_seats"), (inv - sold).alias("free_seats"),
        pct.alias("occupancy_pct"),
        F.when(pct > 80, "high").when(pct > 50, "medium").otherwise("low").alias("band"),
        F.when(F.col("status") == 1, "Active").otherwise("Cancelled").alias("status_label"),
    )


def trip_occupancy_job(spark: SparkSession, path: str) -> DataFrame:
    return trip_occupancy(Snapshot(spark, path))


# ---------------------------------------------------------------- company trips

def company_trips(db: Snapshot, route_text: str | None = None, status: int | None = None,
                  day=None, date_from=None, date_to=None, count_all_seats: bool = False) -> DataFrame:
    """Trips of owned vehicles with route label, reserved seats and capacity.

    Capacity counts the vehicle's active seats, or all its seats with
    ``count_all_seats`` (the per-company listing's rule).
    """
    cities = db.cities
    reserved = db.trip_seats.where(F.col("is_reserved")).groupBy("trip_id").agg(F.count("*").alias("reserved_seats"))
    seats = db.seats if count_all_seats else db.seats.where(F.col("is_active"))
    capacity = seats.groupBy("vehicle_id").agg(F.count("*").alias("capacity"))
    df = (
        db.trips.select("trip_id", "vehicle_id", "from_city_id", "to_city_id", "departure_date",
                        "departure_time", "price", "status")
        .join(db.vehicles.where(F.col("company_id").isNotNull()).select("vehicle_id", "company_id"), "vehicle_id")
        .join(cities.select(F.col("city_id").alias("from_city_id"), F.col("city_name").alias("from_city")), "from_city_id")
        .join(cities.select(F.col("city_id").alias("to_city_id"), F.col("city_name").alias("to_city")), "to_city_id")
        .join(reserved, "trip_id", "left")
        .join(capacity, "vehicle_id", "left")
    )
    if route_text:
        df = df.where(contains_ci(F.col("from_city"), route_text) | contains_ci(F.col("to_city"), route_text))
    if status is not None:
        df = df.where(F.col("status") == status)
    if day is not None:
        df = df.where(F.col("departure_date") == F.lit(day).cast("date"))
    if date_from is not None:
        df = df.where(F.col("departure_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(F.col("departure_date") <= F.lit(date_to).cast("date"))
    return df.select(
        "company_id", "trip_id",
        F.concat(F.col("from_city"), F.lit(" > "), F.col("to_city")).alias("route"),
        "departure_date", "departure_time", "price", "status",
        F.coalesce(F.col("reserved_seats"), F.lit(0)).cast("bigint").alias("reserved_seats"),
        F.coalesce(F.col("capacity"), F.lit(0)).cast("bigint").alias("capacity"),
    )


def company_trips_job(spark: SparkSession, path: str) -> DataFrame:
    return company_trips(Snapshot(spark, path))


# ------------------------------------------------------- route occupancy by day

def route_occupancy_daily(db: Snapshot) -> DataFrame:
    """Per route and departure day: active trips, inventory and sold seats, pooled occupancy percent.

    For demand planning: which routes run full on which days.  The inventory
    is reduced per trip before it meets the trips.
    """
    trips = (
        db.trips.where(F.col("status") == 1).select("trip_id", "from_city_id", "to_city_id", "departure_date")
        .join(db.cities.select(F.col("city_id").alias("from_city_id"), F.col("city_name").alias("from_city")), "from_city_id")
        .join(db.cities.select(F.col("city_id").alias("to_city_id"), F.col("city_name").alias("to_city")), "to_city_id")
        .join(_inventory_per_trip(db), "trip_id", "left")
    )
    agg = trips.groupBy("from_city", "to_city", "departure_date").agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("inventory_seats"), F.lit(0)).cast("bigint").alias("inventory_seats"),
        F.coalesce(F.sum("sold_seats"), F.lit(0)).cast("bigint").alias("sold_seats"),
    )
    return agg.select(
        "from_city", "to_city", "departure_date", "trips", "inventory_seats", "sold_seats",
        F.when(F.col("inventory_seats") > 0, F.col("sold_seats") * F.lit(100.0) / F.col("inventory_seats"))
        .otherwise(F.lit(0.0)).alias("occupancy_pct"),
    )


ROUTE_OCCUPANCY_DAILY_SQL = """
WITH inv AS (SELECT trip_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_reserved) AS r FROM trip_seats GROUP BY trip_id)
SELECT fc.city_name AS from_city, tc.city_name AS to_city, t.departure_date, COUNT(*) AS trips,
  CAST(COALESCE(SUM(inv.n), 0) AS BIGINT) AS inventory_seats, CAST(COALESCE(SUM(inv.r), 0) AS BIGINT) AS sold_seats,
  CASE WHEN COALESCE(SUM(inv.n), 0) > 0 THEN COALESCE(SUM(inv.r), 0) * CAST(100 AS DOUBLE) / SUM(inv.n)
       ELSE CAST(0 AS DOUBLE) END AS occupancy_pct
FROM trips t JOIN cities fc ON fc.city_id = t.from_city_id JOIN cities tc ON tc.city_id = t.to_city_id
LEFT JOIN inv ON inv.trip_id = t.trip_id
WHERE t.status = 1
GROUP BY 1, 2, 3
"""


def route_occupancy_daily_job(spark: SparkSession, path: str) -> DataFrame:
    return route_occupancy_daily(Snapshot(spark, path))


# -------------------------------------------------------- cancellation reasons

def cancellation_reason_counts(db: Snapshot) -> DataFrame:
    """Cancelled reservations per stored reason id (NULL: none given), with their share of all cancellations.

    The total is one number, counted up front.
    """
    cancelled = db.reservations.where(F.col("status") == "Cancelled")
    total_count = cancelled.count()
    return cancelled.groupBy("cancel_reason_id").agg(F.count("*").alias("cancellations")).select(
        "cancel_reason_id", "cancellations",
        (F.col("cancellations") * F.lit(100.0) / F.lit(max(total_count, 1))).alias("share_pct"),
    )


CANCELLATION_REASON_COUNTS_SQL = """
SELECT cancel_reason_id, COUNT(*) AS cancellations,
  COUNT(*) * CAST(100 AS DOUBLE) / (SELECT COUNT(*) FROM reservations WHERE status = 'Cancelled') AS share_pct
FROM reservations WHERE status = 'Cancelled' GROUP BY cancel_reason_id
"""


def cancellation_reason_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return cancellation_reason_counts(Snapshot(spark, path))
