"""Journeys with changes and extra departures against plain models."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatwise import Snapshot
from seatwise.plans.timetable import plan_journeys

NOW = dt.datetime(2026, 7, 1, 12)


def at(day, seconds):
    return None if day is None or seconds is None else dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=seconds)


def _dense(db):
    """Made-up timetable: all trips run between seven cities within five days."""
    day = F.date_add(F.lit(dt.date(2026, 8, 1)), (F.col("trip_id") % 5).cast("int"))
    nights = F.datediff("arrival_date", "departure_date")
    return db.replace(trips=db.trips.withColumn("arrival_date", F.date_add(day, nights)).withColumn("departure_date", day).withColumn(
        "from_city_id", F.col("from_city_id") % 7).withColumn("to_city_id", F.col("to_city_id") % 7))


@pytest.mark.parametrize("folder,dense", [("sf0.01", False), ("sf0.01", True), ("odd", True)])
def test_journeys(spark, data_root, folder, dense):
    db = Snapshot(spark, os.path.join(data_root, folder))
    db = _dense(db) if dense else db
    free = {s.trip_id for s in db.trip_seats.where("not is_reserved").collect()}
    trips = {}
    for t in db.trips.where("status = 1").collect():
        leaves, arrives = at(t.departure_date, t.departure_time), at(t.arrival_date, t.arrival_time)
        if t.trip_id in free and leaves > NOW and arrives and arrives > leaves:
            trips[t.trip_id] = (t.from_city_id, t.to_city_id, leaves, arrives)
    # Trips in order of departure: each extends the best way, by arrival and number of trips, to reach its start in time.
    want = {}
    for day in {leaves.date() for _, _, leaves, _ in trips.values()}:
        end = at(day + dt.timedelta(2), 0)
        running = sorted((t for t in trips.values() if day <= t[2].date() and t[3] < end), key=lambda t: t[2])
        for origin in {t[0] for t in running if t[2].date() == day}:
            ways = defaultdict(list)  # city: (arrival, trips taken)
            for start, goal, leaves, arrives in running:
                taken = [n for there, n in ways[start] if there + dt.timedelta(minutes=30) <= leaves]
                if start == origin and leaves.date() == day:
                    taken.append(0)
                if taken:
                    ways[goal].append((arrives, min(taken) + 1))
            want |= {(day, origin, city): min(found) for city, found in ways.items() if found and city != origin}
    out = plan_journeys(db).result.collect()
    assert {(r.travel_date, r.from_city_id, r.to_city_id): (r.arrives_at, r.trip_count) for r in out} == want and len(out) == len(want)
    assert not dense or any(n > 1 for _, n in want.values())
    for r in out:
        legs = [trips[i] for i in r.trip_ids]
        assert len(legs) == r.trip_count and (legs[0][0], legs[-1][1], legs[-1][3]) == (r.from_city_id, r.to_city_id, r.arrives_at)
        assert legs[0][2].date() == r.travel_date
        assert all(a[1] == b[0] and a[3] + dt.timedelta(minutes=30) <= b[2] for a, b in zip(legs, legs[1:]))
