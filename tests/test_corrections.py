"""Merged reasons, reconciled payments, reservation versions, seat ids and company names against plain models."""

import os
import re
from decimal import Decimal

import pytest

from seatwise import Snapshot
from seatwise.plans.changes import expand_trip_seats, merge_reservation_changes, reservation_versions

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def fold(text):
    return text.translate(str.maketrans("İI", "iı")).lower()


@pytest.mark.parametrize("folder,block", [("sf0.01", 1 << 20), ("sf0.01", 700), ("odd", 3)])
def test_reservation_versions(spark, data_root, folder, block):
    db = Snapshot(spark, os.path.join(data_root, folder))
    columns = db.reservations.columns[1:]
    held = {r.reservation_id: [[None, None, *(r[c] for c in columns)]] for r in db.reservations.collect()}
    latest, current = {}, set(held)
    for e in sorted({e.event_id: e for e in db.reservation_changes.collect()}.values(), key=lambda e: e.seq):
        i = e.reservation_id
        now = latest[i] = max(latest.get(i, e.ts), e.ts)
        if i in current:
            held[i][-1][1] = now
        current.discard(i)
        if e.op != "delete":
            held.setdefault(i, []).append([now, None, *(e.after[c] if e.after else None for c in columns)])
            current.add(i)
    want = {(i, n): tuple(v) for i, versions in held.items() for n, v in enumerate(versions, 1)}
    found = reservation_versions(db, block=block).result
    rows = found.select("reservation_id", "version", "valid_from", "valid_to", *columns).collect()
    assert len(rows) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in rows} == want
    open_ones = found.where("valid_to is null").select(*db.reservations.columns)
    merged = merge_reservation_changes(db)
    assert open_ones.exceptAll(merged).isEmpty() and merged.exceptAll(open_ones).isEmpty()


def test_new_seat_ids_go_on_from_stored_ones(spark, sf01):
    db = Snapshot(spark, sf01)
    stored = max(r.trip_seat_id for r in db.trip_seats.collect())
    new = expand_trip_seats(db, db.trips).select("trip_id", "seat_id", "trip_seat_id").collect()
    assert sorted(r.trip_seat_id for r in new) == list(range(stored + 1, stored + len(new) + 1))
    assert new and sorted(new) == sorted(expand_trip_seats(db, db.trips).select("trip_id", "seat_id", "trip_seat_id").collect())
