"""Reports compared with plain Python over the same rows, one measure at a time."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from seatwise import Snapshot
from seatwise.plans import changes, customers, reports

NOW = dt.datetime(2026, 7, 1, 12)
MONTH_AGO = dt.datetime(2026, 6, 1, 12)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(request, spark, data_root):
    return Snapshot(spark, os.path.join(data_root, request.param))


@pytest.fixture(scope="module")
def rows(db):
    return {t: [r.asDict() for r in db.table(t).collect()]
            for t in ("users", "vehicles", "trips", "cities", "stops", "seats", "reservations", "payments", "trip_seats")}


def _by(rows, key):
    found = defaultdict(list)
    for r in rows:
        found[r[key]].append(r)
    return found


def _revenue(reservations, rows):
    trips, cities, vehicles = (_by(rows[t], k) for t, k in (("trips", "trip_id"), ("cities", "city_id"), ("vehicles", "vehicle_id")))
    done = _by([p for p in rows["payments"] if p["status"] == "Completed"], "reservation_id")
    groups = defaultdict(list)
    for r in reservations:
        if r["status"] in (None, "Cancelled") or r["trip_id"] is None:
            continue
        for t in trips.get(r["trip_id"], []):
            for a in cities.get(t["from_city_id"], []):
                for b in cities.get(t["to_city_id"], []):
                    for v in vehicles.get(t["vehicle_id"], []):
                        paid = done.get(r["reservation_id"], []) if r["reservation_id"] is not None else []
                        groups[a["city_name"], b["city_name"], v["vehicle_type"]].extend([p["amount"] for p in paid] or [None])
    return {k: (len(v), sum(x for x in v if x is not None)) for k, v in groups.items()}


def test_route_revenue(db, rows):
    found = {(r.from_city, r.to_city, r.vehicle_type): (r.sales_count, r.revenue) for r in reports.route_revenue(db).collect()}
    assert found == _revenue(rows["reservations"], rows)


def test_route_revenue_after_changes(db, rows):
    merged = changes.merge_reservation_changes(db)
    merged = [r.asDict() for r in getattr(merged, "result", merged).collect()]
    found = {(r.from_city, r.to_city, r.vehicle_type): (r.sales_count, r.revenue)
             for r in changes.route_revenue_after_changes_job(db.spark, db.path).collect()}
    assert found == _revenue(merged, rows)


def test_dashboards(db, rows):
    count = lambda table, keep: sum(1 for r in rows[table] if keep(r))
    total = reports.dashboard_totals(db).first()
    active = count("users", lambda u: u["status"] == 1)
    assert (total.total_users, total.total_reservations, total.total_trips) == tuple(len(rows[t]) for t in ("users", "reservations", "trips"))
    assert total.active_users == active and total.active_trips == count("trips", lambda t: t["status"] == 1)
    assert total.live_reservations == count("reservations", lambda r: r["status"] not in (None, "Cancelled"))
    assert total.total_revenue == sum(p["amount"] or 0 for p in rows["payments"] if p["status"] == "Completed")
    today = reports.dashboard_today(db).first()
    assert today.active_users == active
    assert today.upcoming_trips == count("trips", lambda t: t["status"] == 1 and t["departure_date"] and t["departure_date"] >= NOW.date())
    assert today.reserved_reservations == count("reservations", lambda r: r["status"] == "Reserved")
    assert today.recent_payments == count("payments", lambda p: p["payment_date"] and p["payment_date"] >= NOW - dt.timedelta(days=1))
    both = reports.admin_dashboard_job(db.spark, db.path).first().asDict()
    assert both.items() >= total.asDict().items() and all(both[k] == v for k, v in today.asDict().items() if k in both)


def test_company_stats(db, rows):
    vehicles, trips = _by(rows["vehicles"], "company_id"), _by(rows["trips"], "vehicle_id")
    bookings, seats, paid = _by(rows["reservations"], "trip_id"), _by(rows["trip_seats"], "trip_id"), _by(rows["payments"], "reservation_id")
    found = Counter()
    for r in reports.company_stats(db).collect():
        mine = vehicles[r.company_id]
        runs = [t for v in mine for t in trips[v["vehicle_id"]]]
        booked = [b for t in runs for b in bookings[t["trip_id"]]]
        done = [p for b in booked for p in paid[b["reservation_id"]] if p["status"] == "Completed"]
        live = [s for t in runs if t["status"] == 1 for s in seats[t["trip_id"]]]
        state = Counter(b["status"] for b in booked)
        assert (r.trips_total, r.trips_active, r.trips_cancelled) == (
            len(runs), sum(t["status"] == 1 for t in runs), sum(t["status"] == 0 for t in runs))
        assert (r.reservations_open, r.reservations_cancelled) == (state["Reserved"] + state["Confirmed"], state["Cancelled"])
        assert r.revenue_total == sum(p["amount"] or 0 for p in done)
        assert r.revenue_month == sum(p["amount"] or 0 for p in done if p["payment_date"] and p["payment_date"] >= MONTH_AGO)
        assert r.buses_active == sum(bool(v["active"]) and v["vehicle_type"] == "Bus" for v in mine)
        assert r.occupancy_pct == pytest.approx(100 * sum(bool(s["is_reserved"]) for s in live) / len(live) if live else 0)
        found[r.company_id] += 1
    assert found == Counter(u["user_id"] for u in rows["users"] if u["role_id"] == 3 and u["status"] == 1)


def test_user_statistics(db, rows):
    done = {p["reservation_id"] for p in rows["payments"] if p["status"] == "Completed"}
    trips, cities, mine = _by(rows["trips"], "trip_id"), _by(rows["cities"], "city_id"), _by(rows["reservations"], "user_id")
    top = {r.user_id: r for r in customers.user_top_destination(db).collect()}
    stats = {r.user_id: r for r in customers.user_stats(db).collect()}
    report = {r.user_id: r for r in customers.user_report(db).collect()}
    paid_basis = {r.user_id: r for r in customers.user_paid_stats(db).collect()}
    resolved = {r.user_id: r for r in customers.user_stats_resolved(db).collect()}
    assert stats.keys() == report.keys() == {u["user_id"] for u in rows["users"] if u["status"] == 1}
    for user, r in stats.items():
        settled = [b for b in mine[user] if b["status"] not in (None, "Cancelled")
                   and (b["payment_status"] == "Paid" or b["reservation_id"] in done)]
        runs = [t for b in settled for t in trips[b["trip_id"]] if t["departure_date"]]
        towns = Counter((c["city_name"], c["city_id"]) for t in runs for c in cities[t["to_city_id"]])
        best = min(((-n, name.encode(), city) for (name, city), n in towns.items()), default=None)
        assert (best is None) == (user not in top) and (best is None or (-best[0], best[2]) == (top[user].reservations, top[user].city_id))
        assert r.top_destination == (best and best[1].decode())
        days = [t["departure_date"] for t in runs]
        assert (r.future_reservations, r.past_reservations) == (sum(d > NOW.date() for d in days), sum(d <= NOW.date() for d in days))
        assert r.last_departure == max(days, default=None)
        assert r.total_reservations == len(mine[user]) and r.cancelled_reservations == sum(b["status"] == "Cancelled" for b in mine[user])
        assert tuple(report[user])[:len(r)] == tuple(r) and len(report[user].recent_trips) <= 10
        swap = (r.total_spend == 0 or r.average_fare == 0) and r.total_reservations > 0
        want = (paid_basis[user].spend, paid_basis[user].trips_all) if swap else (r.total_spend, r.trip_count)
        assert (resolved[user].total_spend, resolved[user].trip_count) == want


def _cents(total, parts):
    """Mean rounded to cents, halves away from zero."""
    return (total / parts).quantize(Decimal("0.01"), ROUND_HALF_UP) if parts else Decimal(0)


def _once(rows, key):
    """One row for each key; only the odd tables repeat any, with equal values."""
    return {r[key]: r for r in rows}


def test_paid_statistics(db, rows):
    trips, mine = _once(rows["trips"], "trip_id"), _by(rows["reservations"], "user_id")
    done = _by([p for p in rows["payments"] if p["status"] == "Completed"], "reservation_id")
    for r in customers.user_paid_stats(db).collect():
        live = [b for b in mine[r.user_id] if b["status"] not in (None, "Cancelled")]
        basis = [b for b in live if b["payment_status"] == "Paid"]
        amounts = [p["amount"] for b in basis for p in done[b["reservation_id"]]]
        runs = {b["trip_id"]: trips[b["trip_id"]] for b in basis if b["trip_id"] in trips}
        prices = [t["price"] for t in runs.values()]
        days = [t["departure_date"] for t in runs.values()]
        assert r.spend == (sum(amounts) or sum(trips[b["trip_id"]]["price"] for b in basis if b["trip_id"] in trips))
        assert r.average == (_cents(sum(amounts), len(amounts)) if amounts else _cents(sum(prices), len(prices)))
        assert (r.trips_future, r.trips_past) == (sum(d >= NOW.date() for d in days), sum(d < NOW.date() for d in days))
        assert (r.trips_all, r.live_reservations) == (len({b["trip_id"] for b in basis}), len(live))
