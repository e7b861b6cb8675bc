"""Hand-built edge cases with values worked out by hand.

All rows here are made up for the tests: tiny tables of cities, trips,
seats, bookings and payments built to hit one rule at a time.
"""

import datetime as dt
from decimal import Decimal

from seatwise import Snapshot
from seatwise.plans import changes, customers, reports
from seatwise.sources.schemas import SCHEMAS

D = dt.date(2026, 7, 1)
NOON = dt.datetime(2026, 7, 1, 12, 0)


def table(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def snapshot(spark, **tables):
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Snapshot.from_frames(spark, **frames)


def m(v):
    return Decimal(str(v)).quantize(Decimal("0.01"))


def trip(trip_id, **kw):
    base = dict(trip_id=trip_id, vehicle_id=1, from_city_id=1, to_city_id=2, departure_date=dt.date(2026, 8, 1),
                departure_time=9 * 3600, price=m(100), status=1, created_at=NOON)
    base.update(kw)
    return base


CITIES = [dict(city_id=1, city_name="Ankara"), dict(city_id=2, city_name="İzmir")]
BUS = [dict(vehicle_id=1, vehicle_type="Bus", seat_count=3, active=True, created_at=NOON, layout_type="2+1")]


def res(rid, **kw):
    base = dict(reservation_id=rid, trip_id=1, seat_id=rid, user_id=1, reservation_date=NOON - dt.timedelta(days=1),
                status="Reserved", payment_status="Paid")
    base.update(kw)
    return base


def pay(pid, rid, amount, status="Completed", **kw):
    base = dict(payment_id=pid, reservation_id=rid, amount=m(amount), payment_date=NOON - dt.timedelta(days=1),
                status=status)
    base.update(kw)
    return base


def test_route_revenue_counts_joined_rows(spark):
    db = snapshot(
        spark, cities=CITIES, vehicles=BUS, trips=[trip(1)],
        reservations=[res(1), res(2, payment_status="Pending"), res(3, status="Cancelled")],
        payments=[pay(10, 1, 60), pay(11, 1, 40), pay(30, 3, 100)],
    )
    (row,) = reports.route_revenue(db).collect()
    assert (row["route"], row["sales_count"], row["revenue"], row["average_payment"]) == ("Ankara - İzmir", 3, m(100), 50.0)


def test_spend_includes_cancelled_but_fare_does_not(spark):
    db = snapshot(
        spark, users=[dict(user_id=1, role_id=2, full_name="A", email="a@b.c", created_at=NOON, status=1)],
        trips=[trip(1), trip(2)],
        reservations=[res(1), res(2, trip_id=2, status="Cancelled")],
        payments=[pay(10, 1, 100), pay(20, 2, 50)],
    )
    assert customers.user_total_spend(db).first()["total_spend"] == m(150)
    assert customers.user_trip_count(db).first()["trip_count"] == 1
    assert customers.user_average_fare(db).first()["average_fare"] == m(100)


def test_paid_basis_falls_back_to_trip_prices(spark):
    db = snapshot(
        spark, users=[dict(user_id=1, role_id=2, full_name="A", email="a@b.c", created_at=NOON, status=1)],
        trips=[trip(1, price=m(100)), trip(2, price=m(40))],
        reservations=[res(1), res(2), res(3, trip_id=2)],
    )
    row = customers.user_paid_stats(db, as_of=NOON).first()
    assert (row["spend"], row["average"], row["trips_all"]) == (m(240), m(70), 2)


def test_trip_leaving_today_is_past_in_view_and_future_in_paid_basis(spark):
    db = snapshot(
        spark, users=[dict(user_id=1, role_id=2, full_name="A", email="a@b.c", created_at=NOON, status=1)],
        cities=CITIES, trips=[trip(1, departure_date=D)], reservations=[res(1)],
    )
    view = customers.user_stats(db, as_of=NOON).first()
    paid = customers.user_paid_stats(db, as_of=NOON).first()
    assert (view["past_reservations"], view["future_reservations"]) == (1, 0)
    assert (paid["trips_future"], paid["trips_past"]) == (1, 0)


def test_company_occupancy_is_pooled(spark):
    db = snapshot(
        spark,
        users=[dict(user_id=9, role_id=3, full_name="Firma", email="f@b.c", created_at=NOON, status=1)],
        vehicles=[dict(vehicle_id=1, vehicle_type="Bus", seat_count=10, active=True, created_at=NOON, company_id=9)],
        trips=[trip(1), trip(2)],
        trip_seats=[dict(trip_seat_id=1, trip_id=1, seat_id=1, is_reserved=True),
                    dict(trip_seat_id=2, trip_id=1, seat_id=2, is_reserved=False)]
        + [dict(trip_seat_id=10 + i, trip_id=2, seat_id=i, is_reserved=False) for i in range(8)],
    )
    assert reports.company_stats(db, as_of=NOON).first()["occupancy_pct"] == 10.0


def test_price_and_time_change_log_one_row(spark):
    before = table(spark, "trips", [trip(1)])
    after = table(spark, "trips", [trip(1, price=m(120), departure_time=10 * 3600)])
    rows = changes.trip_change_log(before, after).collect()
    assert [(r["column_name"], r["old_value"], r["new_value"]) for r in rows] == [("price", "100.00", "120.00")]


def test_ticket_numbers_pad_but_never_cut(spark):
    df = table(spark, "reservations", [res(7, reservation_date=dt.datetime(2026, 7, 1, 9, 5, 3)),
                                       res(1234567, reservation_date=dt.datetime(2026, 7, 1, 9, 5, 3)),
                                       res(8, ticket_number="TK-KEEP")])
    got = {r["reservation_id"]: r["ticket_number"] for r in changes.assign_ticket_numbers(df).collect()}
    assert got == {7: "TK-20260701-090503-00007", 1234567: "TK-20260701-090503-1234567", 8: "TK-KEEP"}


def test_company_trips_capacity_rules(spark):
    db = snapshot(
        spark, cities=CITIES,
        vehicles=[dict(vehicle_id=1, vehicle_type="Bus", seat_count=3, active=True, created_at=NOON, company_id=9)],
        seats=[dict(seat_id=1, vehicle_id=1, seat_no="1", is_active=True),
               dict(seat_id=2, vehicle_id=1, seat_no="2", is_active=False)],
        trips=[trip(1)],
    )
    assert reports.company_trips(db).first()["capacity"] == 1
    assert reports.company_trips(db, count_all_seats=True).first()["capacity"] == 2


def test_payment_status_change_is_logged(spark):
    feed = spark.createDataFrame(
        [(5, "update", ("Pending", Decimal("10.00"), NOON), ("Completed", Decimal("10.00"), NOON), NOON)],
        "payment_id bigint, op string, before struct<status:string,amount:decimal(10,2),payment_date:timestamp_ntz>, "
        "after struct<status:string,amount:decimal(10,2),payment_date:timestamp_ntz>, ts timestamp_ntz",
    )
    (row,) = changes.payment_change_log(feed).collect()
    assert (row["action"], row["old_status"], row["new_status"]) == ("StatusChanged", "Pending", "Completed")
