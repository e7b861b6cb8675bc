"""How full each trip will be at departure, from how trips filled before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import clock
from seatwise.plans.upkeep import seat_counts
from seatwise.sources.snapshot import Snapshot

#: A mean over a city or route counts as much as the one above it when it rests on this many trips.
WEIGHT = 20
#: Bookings made earlier than this many days ahead count as made then.
LONGEST_LEAD = 365


def _share_by_route(past: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Mean share by origin and by route, each drawn towards the mean above it, and the overall mean."""
    def drawn(above: Column) -> Column:
        return (F.sum("share") + WEIGHT * above) / (F.count("*") + WEIGHT)

    overall = F.coalesce(past.agg(F.avg("share")).scalar(), F.lit(0.0))
    origins = past.groupBy("from_city_id").agg(drawn(overall).alias("_origin"))
    routes = past.join(origins, "from_city_id").groupBy("from_city_id", "to_city_id").agg(drawn(F.any_value("_origin")).alias("_route"))
    return origins, routes, overall


def _expected(trips: DataFrame, past: DataFrame) -> DataFrame:
    origins, routes, overall = _share_by_route(past)
    return trips.join(routes, ["from_city_id", "to_city_id"], "left").join(origins, "from_city_id", "left").withColumn(
        "expected", F.coalesce("_route", "_origin", overall)).drop("_route", "_origin")


def booking_curve(db: Snapshot, today: dt.date) -> list[float]:
    """Share of a trip's bookings that exist 0, 1, 2, ... days before it leaves, over all trips that have left."""
    left = db.trips.where(F.col("departure_date") < F.lit(today)).select("trip_id", "departure_date")
    ahead = F.greatest(F.lit(0), F.least(F.lit(LONGEST_LEAD), F.datediff("departure_date", F.to_date("reservation_date"))))
    kept = db.reservations.where("status <> 'Cancelled'").select("trip_id", "reservation_date").join(left, "trip_id")
    made = {r.ahead: r["count"] for r in kept.groupBy(ahead.alias("ahead")).count().collect()}  # one row a day
    total = sum(made.values())
    return [sum(n for lead, n in made.items() if lead >= day) / total if total else 0.0 for day in range(LONGEST_LEAD + 1)]


def forecast_occupancy(db: Snapshot, as_of=None) -> DataFrame:
    """(trip_id, departure_date, actual, predicted) of active trips with inventory that left in the last month or will leave.

    A trip that has left is predicted from trips before that month alone, so that ``actual`` can be held against it.
    A trip to come is predicted from all that have left: the seats reserved so far, and of the share usual on its
    route what the booking curve says is still to come.
    """
    now = clock.as_of_value(as_of)
    today = now.date()
    split = clock.minus_months(clock.ts_lit(as_of), 1).cast("date")
    counts = seat_counts(db.trip_seats).select("trip_id", (F.col("reserved_seats") / F.col("all_seats")).alias("share"))
    trips = db.trips.where("status = 1").select("trip_id", "from_city_id", "to_city_id", "departure_date").join(counts, "trip_id")
    day = F.col("departure_date")
    gone = _expected(trips.where((day >= split) & (day < F.lit(today))), trips.where(day < split))
    ahead = _expected(trips.where(day >= F.lit(today)), trips.where(day < F.lit(today)))
    curve = F.array(*map(F.lit, booking_curve(db, today)))
    to_come = 1 - F.get(curve, F.least(F.lit(LONGEST_LEAD), F.datediff(day, F.lit(today))))
    return gone.select("trip_id", day, F.col("share").alias("actual"), F.col("expected").alias("predicted")).unionByName(
        ahead.select("trip_id", day, F.lit(None).cast("double").alias("actual"),
                     F.least(F.lit(1.0), F.col("share") + F.col("expected") * to_come).alias("predicted")))


def forecast_occupancy_job(spark: SparkSession, path: str) -> DataFrame:
    return forecast_occupancy(Snapshot(spark, path))
