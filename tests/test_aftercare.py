"""Rebooking, refunds and the occupancy forecast against plain models and their own laws."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatwise import Snapshot
from seatwise.plans.aftercare import rebook_cancelled_trips
from seatwise.plans.forecast import forecast_occupancy

NOW = dt.datetime(2026, 7, 1, 12)


def _crowded(db):
    """Made-up day: every third trip is cancelled, and all trips of a route leave on one day, so passengers outnumber seats."""
    later = F.col("trip_id") % 3 != 0
    trips = db.trips.withColumn("status", F.when(later, F.col("status")).otherwise(0)).withColumn(
        "departure_date", F.lit(dt.date(2026, 8, 1))).withColumn("from_city_id", F.col("from_city_id") % 3).withColumn(
        "to_city_id", F.col("to_city_id") % 3)
    return db.replace(trips=trips)


@pytest.mark.parametrize("folder,crowd", [("sf0.001", True), ("sf0.01", False), ("odd", True)])
def test_rebooking(spark, data_root, folder, crowd):
    db = Snapshot(spark, os.path.join(data_root, folder))
    db = _crowded(db) if crowd else db
    trips = {t.trip_id: t for t in db.trips.collect()}
    future = {i: (t.from_city_id, t.to_city_id, t.departure_date) for i, t in trips.items()
              if dt.datetime.combine(t.departure_date, dt.time()) + dt.timedelta(seconds=t.departure_time) > NOW}
    live = [r for r in db.reservations.collect() if r.status != "Cancelled"]
    held = {(r.trip_id, r.seat_id) for r in live}
    free, want = defaultdict(list), {}
    for s in sorted((s for s in db.trip_seats.collect() if s.trip_id in trips), key=lambda s: (trips[s.trip_id].departure_time, s.trip_id, s.trip_seat_id)):
        if not s.is_reserved and s.trip_id in future and trips[s.trip_id].status == 1 and (s.trip_id, s.seat_id) not in held:
            free[future[s.trip_id]].append((s.trip_id, s.seat_id))
    for r in sorted(live, key=lambda r: (r.reservation_date, r.reservation_id)):
        if r.trip_id in future and trips[r.trip_id].status == 0:
            seats = free[future[r.trip_id]]
            want[r.reservation_id] = (r.trip_id, *(seats.pop(0) if seats else (None, None)))
    out = rebook_cancelled_trips(db)
    found = {r.reservation_id: tuple(r)[1:] for r in out.result.collect()}
    assert found == want
    if crowd:
        assert any(new is None for _, new, _ in want.values()) and any(new for _, new, _ in want.values())
    moved = {r: (trip, seat) for r, (_, trip, seat) in want.items() if trip}
    after = {r.reservation_id: (r.trip_id, r.seat_id) for r in out.tables["reservations"].collect()}
    assert len(after) == db.reservations.count() and moved.items() <= after.items()
    reserved = {(s.trip_id, s.seat_id): s.is_reserved for s in out.tables["trip_seats"].collect()}
    assert all(reserved[seat] for seat in moved.values())


def test_forecast(spark, data_root):
    db = Snapshot(spark, os.path.join(data_root, "sf0.1"))
    rows = forecast_occupancy(db).collect()
    assert all(r.predicted is not None and 0 <= r.predicted <= 1 for r in rows)
    assert all((r.actual is None) == (r.departure_date >= NOW.date()) and r.departure_date >= dt.date(2026, 6, 1) for r in rows)
    scored = [r for r in rows if r.actual is not None]
    # The mean share of earlier trips from the same city, or of all earlier trips, predicts no better.
    share = db.trip_seats.groupBy("trip_id").agg(F.avg(F.col("is_reserved").cast("int")).alias("share"))
    trips = {r.trip_id: r for r in db.trips.where("status = 1").join(share, "trip_id").collect()}
    by_city = defaultdict(list)
    for t in trips.values():
        if t.departure_date < dt.date(2026, 6, 1):
            by_city[t.from_city_id].append(t.share)
            by_city[None].append(t.share)
    mean = {city: sum(s) / len(s) for city, s in by_city.items()}
    plain = sum(abs(mean.get(trips[r.trip_id].from_city_id, mean[None]) - r.actual) for r in scored)
    assert len(scored) >= 200 and sum(abs(r.predicted - r.actual) for r in scored) <= plain

    # Made-up change: all seats of trips since the split are free. What was predicted for trips that have left stays.
    late = db.trips.where("departure_date >= '2026-06-01'").select("trip_id", F.lit(True).alias("late"))
    emptied = db.trip_seats.join(late, "trip_id", "left").withColumn("is_reserved", F.col("is_reserved") & F.col("late").isNull())
    again = forecast_occupancy(db.replace(trip_seats=emptied, reservations=db.reservations.join(late, "trip_id", "left_anti")))
    kept = {r.trip_id: r.predicted for r in again.where("actual is not null").collect()}
    assert kept == {r.trip_id: pytest.approx(r.predicted) for r in scored}
    assert forecast_occupancy(db.replace(trips=db.trips.limit(0))).count() == 0
