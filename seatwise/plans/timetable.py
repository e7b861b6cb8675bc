"""Planning on the timetable: journeys with changes, and extra departures where seats ran out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions import clock
from seatwise.functions import preferences as prefs
from seatwise.operators.ids import unused_id
from seatwise.operators.ranking import row_number_in_buckets
from seatwise.plans.booking import SLOT_NOTIFICATION, derived_id, settle_bookings
from seatwise.plans.changes import expand_trip_seats
from seatwise.plans.outbox import outbox_rows
from seatwise.sources.sinks import JobOutput, materialize
from seatwise.sources.snapshot import Snapshot

EXTRA_TRIPS_AS_OF = "2026-07-02 12:00:00"
#: Ranks that are sorted together when spare vehicles are numbered.
RANK_BLOCK = 10_000


def _connections(db: Snapshot, as_of) -> DataFrame:
    """Future trips with a free seat that are worth taking: none between the same cities leaves later that day and arrives as early."""
    departs = clock.at_time_of_day(F.col("departure_date"), F.col("departure_time"))
    arrives = clock.at_time_of_day(F.col("arrival_date"), F.col("arrival_time"))
    free = db.trip_seats.where("not is_reserved").select("trip_id")
    route_day = ["from_city_id", "to_city_id", "departure_date"]
    trips = db.trips.where("status = 1").select(
        "trip_id", *route_day, departs.alias("departs_at"), arrives.alias("arrives_at"))
    trips = trips.where((F.col("departs_at") > clock.ts_lit(as_of)) & (F.col("arrives_at") > F.col("departs_at"))).join(
        free, "trip_id", "left_semi")
    # A day has so many departure times and no more, whatever the number of trips.
    fastest = trips.groupBy(*route_day, "departs_at").agg(F.min(F.struct("arrives_at", "trip_id")).alias("_t"))
    later = Window.partitionBy(*route_day).orderBy(F.desc("departs_at")).rowsBetween(Window.unboundedPreceding, -1)
    best_later = F.min("_t.arrives_at").over(later)
    return fastest.withColumn("_later", best_later).where("_later is null or _t.arrives_at < _later").select(
        *route_day, "departs_at", "_t.*")


def plan_journeys(db: Snapshot, as_of=None, change_minutes: int = 30) -> JobOutput:
    """Earliest arrival from each city at every other, for each travel day, changing trips where it helps.

    A journey begins on its travel day and ends before the day after the next one. It may come back to where it began
    and go on from there the next day. Each pass of the loop adds one trip
    to the journeys that the last pass made faster, so the first journey to reach the earliest arrival has the fewest
    trips. No pass follows once nothing gets faster; two days hold few changes, so there are few passes.
    """
    trips = materialize(_connections(db, as_of))
    pair = ["travel_date", "from_city_id", "to_city_id"]
    end = F.date_add("travel_date", 2).cast("timestamp_ntz")
    fastest = F.min(F.struct("arrives_at", "trip_ids")).alias("_j")

    newest = materialize(trips.withColumn("travel_date", F.col("departure_date")).where(F.col("arrives_at") < end).withColumn(
        "trip_ids", F.array("trip_id")).groupBy(*pair).agg(fastest).select(*pair, "_j.*"))
    passes = [newest]
    onward = trips.select(F.col("from_city_id").alias("_via"), F.col("departure_date").alias("_day"), "to_city_id", "departs_at",
                          "arrives_at", "trip_id")
    while not newest.isEmpty():
        ready = F.col("arrives_at") + F.make_dt_interval(mins=F.lit(change_minutes))
        waiting = newest.withColumn("_ready", ready).where(F.col("_ready") < end).select(
            "travel_date", "from_city_id", F.col("to_city_id").alias("_via"), "trip_ids", "_ready",
            F.explode(F.sequence(F.to_date("_ready"), F.date_add("travel_date", 1))).alias("_day"))
        longer = waiting.join(onward, ["_via", "_day"]).where(
            (F.col("departs_at") >= F.col("_ready")) & (F.col("arrives_at") < end)
        ).withColumn("trip_ids", F.concat("trip_ids", F.array("trip_id"))).groupBy(*pair).agg(fastest).select(*pair, "_j.*")
        known = reduce(DataFrame.unionByName, passes).groupBy(*pair).agg(F.min("arrives_at").alias("_known"))
        newest = materialize(longer.join(known, pair, "left").where("_known is null or arrives_at < _known").drop("_known"))
        passes.append(newest)

    journeys = reduce(DataFrame.unionByName, passes).where("from_city_id <> to_city_id").groupBy(*pair).agg(fastest).select(
        *pair, "_j.arrives_at", F.size("_j.trip_ids").alias("trip_count"), "_j.trip_ids")
    return JobOutput(journeys, tables={"journeys": journeys.repartitionByRange("travel_date")})


def _spare_vehicles(db: Snapshot, wanted: DataFrame) -> DataFrame:
    """The first idle vehicles of each (departure_date, vehicle_type) in ``wanted``, as many as its column ``trips``, as ``nth``.

    Vehicles are ranked once per type, by active seats. The n-th idle one of a day is among the first n plus as many as
    are busy, so only these are looked at, not the whole fleet for every day.
    """
    seats = db.seats.where("is_active").groupBy("vehicle_id").agg(F.count("*").alias("seats"))
    fleet = row_number_in_buckets(
        db.vehicles.where("active").select("vehicle_id", "vehicle_type").join(seats, "vehicle_id"), ["vehicle_type"],
        [F.desc("seats"), F.asc("vehicle_id")], [(F.col("seats"), True), (F.floor(F.col("vehicle_id") / RANK_BLOCK), False)], "_rank")
    busy = db.trips.where("status = 1").select("departure_date", "vehicle_id").distinct()
    day = ["departure_date", "vehicle_type"]
    running = busy.join(fleet.select("vehicle_id", "vehicle_type"), "vehicle_id").groupBy(*day).agg(F.count("*").alias("_busy"))
    looked_at = wanted.join(running, day, "left").withColumn(
        "_rank", F.explode(F.sequence(F.lit(1), (F.col("trips") + F.coalesce("_busy", F.lit(0))).cast("int"))))
    idle = looked_at.join(fleet, ["vehicle_type", "_rank"]).join(busy, ["departure_date", "vehicle_id"], "left_anti")
    return row_number_in_buckets(idle, day, [F.asc("_rank")], [(F.floor(F.col("_rank") / RANK_BLOCK), False)], "nth").select(
        *day, "nth", "vehicle_id", "seats")


def plan_extra_trips(db: Snapshot, requests: DataFrame | None = None, as_of=EXTRA_TRIPS_AS_OF, min_unserved: int = 10) -> JobOutput:
    """Extra departures, with vehicles that stand idle that day, for trips that refused many customers for want of a seat.

    A customer who got another seat on the trip isn't counted, and seats still free are subtracted. The trip that
    refused most gets the largest vehicle of its type. An extra trip has the route, times and price of the full one;
    everyone refused is told of it.
    """
    decided = materialize(settle_bookings(db, requests).select("request_id", "trip_id", "seat_id", "user_id", "reason"))
    accepted = decided.where("reason is null")
    refused = decided.where("reason = 'seat_taken'").groupBy("trip_id", "user_id").agg(F.min("request_id").alias("request_id")).join(
        accepted.select("trip_id", "user_id"), ["trip_id", "user_id"], "left_anti")
    free = db.trip_seats.where("not is_reserved").join(accepted.select("trip_id", "seat_id"), ["trip_id", "seat_id"], "left_anti")
    departs = clock.at_time_of_day(F.col("departure_date"), F.col("departure_time"))
    full = (
        refused.groupBy("trip_id").agg(F.count("*").alias("_refused"))
        .join(free.groupBy("trip_id").agg(F.count("*").alias("_free")), "trip_id", "left")
        .withColumn("unserved", F.col("_refused") - F.coalesce("_free", F.lit(0))).where(F.col("unserved") >= min_unserved)
        .join(db.trips.where((F.col("status") == 1) & (departs > clock.ts_lit(as_of))).select("trip_id", "departure_date", "vehicle_id"), "trip_id")
        .join(db.vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
        .select("trip_id", "departure_date", "vehicle_type", "unserved")
    )
    day = ["departure_date", "vehicle_type"]
    full = materialize(row_number_in_buckets(full, day, [F.desc("unserved"), F.asc("trip_id")], [(F.col("unserved"), True)], "nth"))
    spare = _spare_vehicles(db, full.groupBy(*day).agg(F.count("*").alias("trips")))
    plan = materialize(full.join(spare, [*day, "nth"], "left").select("trip_id", "departure_date", "unserved", "vehicle_id", "seats"))

    relieved = plan.where("vehicle_id is not null").select("trip_id", F.col("vehicle_id").alias("_spare"))
    extra = db.trips.join(relieved, "trip_id").withColumns({
        "trip_id": unused_id(db, "trips", "trip_id", F.col("trip_id")), "vehicle_id": F.col("_spare"), "created_at": clock.ts_lit(as_of),
    }).select(*db.trips.columns)
    told = refused.join(relieved, "trip_id").join(db.trips.select("trip_id", "departure_date", "departure_time"), "trip_id").join(
        db.users.select("user_id", F.col("preferences").alias("_prefs")), "user_id")
    notes = outbox_rows(
        told, unused_id(db, "notification_queue", "notification_id", derived_id(F.col("request_id"), SLOT_NOTIFICATION)), F.col("user_id"),
        F.lit("ExtraTrip"), prefs.change_channel(F.col("_prefs")), clock.ts_lit(as_of), subject=F.lit("Extra departure"),
        message=F.concat(F.lit("Seats are free on an extra trip on "), F.col("departure_date").cast("string"), F.lit(" at "),
                         clock.hhmm(F.col("departure_time"))))
    return JobOutput(plan, appends={"trips": extra, "trip_seats": expand_trip_seats(db, extra), "notification_queue": notes})


def plan_journeys_job(spark: SparkSession, path: str) -> DataFrame:
    return plan_journeys(Snapshot(spark, path)).result


def plan_extra_trips_job(spark: SparkSession, path: str) -> DataFrame:
    return plan_extra_trips(Snapshot(spark, path)).result
