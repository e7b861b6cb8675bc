"""Change-driven dataflow: what the ticketing schema does when rows are inserted, updated or deleted.

Input is a change feed ``(event_id, key, op, before, after, seq, ts[, actor])``
where ``before`` and ``after`` are row images (NULL for inserts and deletes
respectively).  Replayed events carry the same ``event_id`` and are counted
once.  Every transform is a filter on the transition plus lookups, so it runs
the same way over a batch feed, a diff of two snapshots (``diff_snapshots``)
or a micro-batch of a stream.

Where the latest event per key decides (seat state, merged reservations), the
decision is a ``max_by`` over ``seq`` -- a partially aggregated reduction, so a
hot key is combined on the map side rather than sorted in one task.  Replayed
copies cannot change such a maximum, so they need no step of their own; elsewhere
they are dropped after the filter, when few rows are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions import preferences as prefs
from seatwise.operators.ids import unused_id
from seatwise.operators.numbering import number_rows
from seatwise.plans.reports import route_revenue
from seatwise.sources.schemas import SCHEMAS
from seatwise.sources.sinks import JobOutput
from seatwise.sources.snapshot import Snapshot


def distinct_events(changes: DataFrame, key: str = "event_id") -> DataFrame:
    """Replayed events are exact copies sharing an id: keep one of each."""
    return changes.dropDuplicates([key])


# ------------------------------------------------------------------ snapshots

def diff_snapshots(before: DataFrame, after: DataFrame, key: str, image: Sequence[str] | None = None) -> DataFrame:
    """Pair rows of two snapshots by ``key`` into insert, update and delete records.

    Rows are compared NULL-safely on every column; unchanged keys give no
    record.  ``before``/``after`` images hold the ``image`` columns (all
    non-key columns by default).
    """
    cols = [c for c in before.columns if c != key]
    image = list(image) if image is not None else cols
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols]).withColumn("_b", F.lit(True))
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in cols]).withColumn("_a", F.lit(True))
    j = b.join(a, key, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    op = F.when(F.col("_b").isNull(), "insert").when(F.col("_a").isNull(), "delete").otherwise("update")
    before_img = F.when(F.col("_b").isNotNull(), F.struct(*[F.col(f"_b_{c}").alias(c) for c in image]))
    after_img = F.when(F.col("_a").isNotNull(), F.struct(*[F.col(f"_a_{c}").alias(c) for c in image]))
    return j.where(F.col("_b").isNull() | F.col("_a").isNull() | ~same).select(
        key, op.alias("op"), before_img.alias("before"), after_img.alias("after")
    )


def trip_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """One audit row per changed price, status or departure date of a trip, values as text.

    Departure time changes are not logged.  Price text has two decimals,
    dates are yyyy-MM-dd.
    """
    watched = ["price", "status", "departure_date"]
    b = before.select("trip_id", *[F.col(c).cast("string").alias(f"_b_{c}") for c in watched])
    a = after.select("trip_id", *[F.col(c).cast("string").alias(f"_a_{c}") for c in watched])
    pairs = b.join(a, "trip_id")
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_b_{c}").alias("old_value"), F.col(f"_a_{c}").alias("new_value"))
        for c in watched
    ])
    return (
        pairs.select("trip_id", F.inline(rows))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


# ------------------------------------------------------------------- inventory

def expand_trip_seats(db: Snapshot, new_trips: DataFrame | None = None) -> DataFrame:
    """Free inventory rows for trips without any: one per active seat of the trip's vehicle.

    By default the new trips are active trips with no inventory row.  Row ids
    go on from the largest stored one, by trip and seat, so a rerun produces the same ids.
    """
    if new_trips is None:
        new_trips = db.trips.where(F.col("status") == 1).join(db.trip_seats.select("trip_id"), "trip_id", "left_anti")
    seats = db.seats.where(F.col("is_active")).select("seat_id", "vehicle_id")
    rows = new_trips.select("trip_id", "vehicle_id").join(seats, "vehicle_id").select("trip_id", "seat_id")
    return number_rows(rows, "trip_id", "seat_id").select(
        "trip_id", "seat_id", F.lit(False).alias("is_reserved"),
        unused_id(db, "trip_seats", "trip_seat_id", F.col("n") + 1).alias("trip_seat_id"),
        F.lit(None).cast("timestamp_ntz").alias("reserved_at"),
    )


def seat_events(changes: DataFrame, include_frees: bool = True) -> DataFrame:
    """Events of a change feed that take a seat (new bookings) or free one (moves into Cancelled)."""
    occupy = changes.where(F.col("op") == "insert").select(
        F.col("after.trip_id").alias("trip_id"), F.col("after.seat_id").alias("seat_id"), "seq", "ts",
        F.lit(True).alias("occupies"),
    )
    if not include_frees:
        return occupy
    frees = changes.where(
        (F.col("op") == "update") & (F.col("before.status") != "Cancelled") & (F.col("after.status") == "Cancelled")
    ).select(
        F.col("after.trip_id").alias("trip_id"), F.col("after.seat_id").alias("seat_id"), "seq", "ts",
        F.lit(False).alias("occupies"),
    )
    return occupy.unionByName(frees)


def seat_state(changes: DataFrame, include_frees: bool = True) -> DataFrame:
    """Per (trip_id, seat_id) touched by the feed: the deciding (highest-seq) occupy or free event."""
    ev = seat_events(changes, include_frees)
    return ev.groupBy("trip_id", "seat_id").agg(
        F.max_by(F.struct("occupies", "ts", "seq"), "seq").alias("_d")
    ).select("trip_id", "seat_id", F.col("_d.occupies").alias("occupies"), F.col("_d.ts").alias("ts"),
             F.col("_d.seq").alias("seq"))


def apply_seat_state(trip_seats: DataFrame, state: DataFrame) -> DataFrame:
    """Inventory with each row's deciding event applied; ``changed`` marks rows that differ."""
    j = trip_seats.join(state, ["trip_id", "seat_id"], "left")
    hit = F.col("occupies").isNotNull()
    is_reserved = F.when(hit, F.col("occupies")).otherwise(F.col("is_reserved"))
    reserved_at = F.when(hit, F.when(F.col("occupies"), F.col("ts"))).otherwise(F.col("reserved_at"))
    return j.select(
        "trip_seat_id", "trip_id", "seat_id", is_reserved.alias("is_reserved"),
        reserved_at.cast("timestamp_ntz").alias("reserved_at"),
        (~is_reserved.eqNullSafe(F.col("is_reserved")) | ~reserved_at.eqNullSafe(F.col("reserved_at"))).alias("changed"),
    )


def occupy_seats(db: Snapshot, changes: DataFrame) -> DataFrame:
    """Mark the inventory row of every inserted reservation reserved, stamped with the event time."""
    return apply_seat_state(db.trip_seats, seat_state(changes, include_frees=False))


def release_seats(db: Snapshot, changes: DataFrame) -> DataFrame:
    """Bookings occupy and moves into Cancelled free; per inventory row the latest such event wins."""
    return apply_seat_state(db.trip_seats, seat_state(changes, include_frees=True))


_INVENTORY_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM reservation_changes),
d AS (
  SELECT after.trip_id AS trip_id, after.seat_id AS seat_id, seq, ts, TRUE AS occupies FROM ev WHERE op = 'insert'
  {frees}),
w0 AS (SELECT trip_id, seat_id, arg_max({{'o': occupies, 't': ts}}, seq) AS l FROM d GROUP BY 1, 2),
w AS (SELECT trip_id, seat_id, l.o AS occupies, l.t AS ts FROM w0)
SELECT ts2.trip_seat_id,
  CASE WHEN w.occupies IS NULL THEN ts2.is_reserved ELSE w.occupies END AS is_reserved,
  CASE WHEN w.occupies IS NULL THEN ts2.reserved_at WHEN w.occupies THEN w.ts END AS reserved_at,
  (CASE WHEN w.occupies IS NULL THEN ts2.is_reserved ELSE w.occupies END) IS DISTINCT FROM ts2.is_reserved
  OR (CASE WHEN w.occupies IS NULL THEN ts2.reserved_at WHEN w.occupies THEN w.ts END) IS DISTINCT FROM ts2.reserved_at
    AS changed
FROM trip_seats ts2 LEFT JOIN w ON w.trip_id = ts2.trip_id AND w.seat_id = ts2.seat_id
"""

OCCUPY_SEATS_SQL = _INVENTORY_SQL.format(frees="")
RELEASE_SEATS_SQL = _INVENTORY_SQL.format(frees="""UNION ALL
  SELECT after.trip_id, after.seat_id, seq, ts, FALSE FROM ev
  WHERE op = 'update' AND before.status <> 'Cancelled' AND after.status = 'Cancelled'""")


EXPAND_TRIP_SEATS_SQL = """
SELECT t.trip_id, s.seat_id, FALSE AS is_reserved
FROM trips t JOIN seats s ON s.vehicle_id = t.vehicle_id AND s.is_active
WHERE t.status = 1 AND NOT EXISTS (SELECT 1 FROM trip_seats ts WHERE ts.trip_id = t.trip_id)
"""


# ------------------------------------------------------------------- payments

def payment_change_log(payment_changes: DataFrame) -> DataFrame:
    """Audit rows for payments: 'Created' for inserts, 'StatusChanged' for status updates.

    ``payment_changes``: (payment_id, op, before, after, ts) with images
    holding at least ``status``, ``amount`` and ``payment_date``.
    """
    created = payment_changes.where(F.col("op") == "insert").select(
        "payment_id", F.lit("Created").alias("action"), F.lit(None).cast("string").alias("old_status"),
        F.col("after.status").alias("new_status"),
        F.concat(F.lit("Payment created: "), F.col("after.amount").cast("decimal(18,2)").cast("string")).alias("description"),
        F.col("after.payment_date").alias("log_date"),
    )
    changed = payment_changes.where(
        (F.col("op") == "update") & ~F.col("before.status").eqNullSafe(F.col("after.status"))
    ).select(
        "payment_id", F.lit("StatusChanged").alias("action"), F.col("before.status").alias("old_status"),
        F.col("after.status").alias("new_status"),
        F.concat(F.lit("Payment status changed: "), F.coalesce(F.col("before.status"), F.lit("")), F.lit(" -> "),
                 F.coalesce(F.col("after.status"), F.lit(""))).alias("description"),
        F.col("ts").alias("log_date"),
    )
    return created.unionByName(changed)


# ------------------------------------------------------------- ticket numbers

def assign_ticket_numbers(reservations: DataFrame, prefix: str = "TK") -> DataFrame:
    """Fill missing ticket numbers as prefix-yyyyMMdd-HHmmss-id (id zero-padded to five, never cut)."""
    rid = F.col("reservation_id").cast("string")
    padded = F.when(F.length(rid) < 5, F.lpad(rid, 5, "0")).otherwise(rid)
    generated = F.concat_ws(
        "-", F.lit(prefix), F.date_format("reservation_date", "yyyyMMdd"), F.date_format("reservation_date", "HHmmss"),
        padded,
    )
    missing = F.col("ticket_number").isNull()
    return reservations.withColumn("assigned", missing).withColumn(
        "ticket_number", F.when(missing, generated).otherwise(F.col("ticket_number"))
    )


ASSIGN_TICKET_NUMBERS_SQL = """
SELECT reservation_id,
  COALESCE(ticket_number, 'TK-' || strftime(reservation_date, '%Y%m%d') || '-' || strftime(reservation_date, '%H%M%S')
    || '-' || CASE WHEN length(CAST(reservation_id AS VARCHAR)) < 5 THEN lpad(CAST(reservation_id AS VARCHAR), 5, '0')
                   ELSE CAST(reservation_id AS VARCHAR) END) AS ticket_number,
  ticket_number IS NULL AS assigned
FROM reservations
"""


# --------------------------------------------------------------- notifications

def _user_prefs(db: Snapshot) -> DataFrame:
    return db.users.select("user_id", F.col("preferences").alias("_prefs"))


def notify_reserved(db: Snapshot, changes: DataFrame) -> DataFrame:
    """Outbox rows for new reservations, unless the user switched reservation messages off."""
    ev = distinct_events(changes.where(F.col("op") == "insert")).select(
        "event_id", F.col("after.user_id").alias("user_id"), "reservation_id", "ts"
    )
    j = ev.join(_user_prefs(db), "user_id", "left").where(prefs.type_enabled(F.col("_prefs"), "reservation_enabled"))
    return j.select(
        "event_id", "user_id", "reservation_id", F.lit("Reservation").alias("notification_type"),
        prefs.change_channel(F.col("_prefs")).alias("method"), F.lit("Pending").alias("status"),
        F.lit(0).cast("int").alias("retry_count"), F.col("ts").alias("created_at"),
    )


_CHANNEL_SQL = """CASE WHEN COALESCE(u.preferences.email_enabled, FALSE) AND COALESCE(u.preferences.sms_enabled, FALSE)
    THEN 'Both' WHEN COALESCE(u.preferences.sms_enabled, FALSE) THEN 'SMS' ELSE 'Email' END"""

NOTIFY_RESERVED_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM reservation_changes)
SELECT ev.event_id, ev.after.user_id AS user_id, ev.reservation_id, 'Reservation' AS notification_type,
  {_CHANNEL_SQL} AS method, 'Pending' AS status, 0 AS retry_count, ev.ts AS created_at
FROM ev LEFT JOIN users u ON u.user_id = ev.after.user_id
WHERE ev.op = 'insert' AND COALESCE(u.preferences.reservation_enabled, TRUE)
"""


def notify_cancelled(db: Snapshot, changes: DataFrame) -> DataFrame:
    """Outbox rows for moves into Cancelled, with the stored reason id, unless opted out."""
    ev = distinct_events(changes.where(
        (F.col("op") == "update") & (F.col("before.status") != "Cancelled") & (F.col("after.status") == "Cancelled")
    )).select("event_id", F.col("after.user_id").alias("user_id"), "reservation_id",
             F.col("after.cancel_reason_id").alias("reason_id"), "ts")
    j = ev.join(_user_prefs(db), "user_id", "left").where(prefs.type_enabled(F.col("_prefs"), "cancellation_enabled"))
    return j.select(
        "event_id", "user_id", "reservation_id", prefs.change_channel(F.col("_prefs")).alias("method"), "reason_id",
        F.col("ts").alias("created_at"),
    )


NOTIFY_CANCELLED_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM reservation_changes)
SELECT ev.event_id, ev.after.user_id AS user_id, ev.reservation_id, {_CHANNEL_SQL} AS method,
  ev.after.cancel_reason_id AS reason_id, ev.ts AS created_at
FROM ev LEFT JOIN users u ON u.user_id = ev.after.user_id
WHERE ev.op = 'update' AND ev.before.status <> 'Cancelled' AND ev.after.status = 'Cancelled'
  AND COALESCE(u.preferences.cancellation_enabled, TRUE)
"""


def notify_paid(db: Snapshot, payment_changes: DataFrame) -> DataFrame:
    """Outbox rows when a payment is updated from Pending to Completed.

    ``payment_changes``: (payment_id, op, before, after, ts) with images
    holding ``status``, ``amount`` and ``reservation_id``.  Payments inserted
    already Completed never notify.
    """
    ev = payment_changes.where(
        (F.col("op") == "update") & (F.col("before.status") == "Pending") & (F.col("after.status") == "Completed")
    ).select("payment_id", F.col("after.reservation_id").alias("reservation_id"), F.col("after.amount").alias("amount"),
             "ts")
    j = (
        ev.join(db.reservations.select("reservation_id", "user_id", "ticket_number"), "reservation_id")
        .join(_user_prefs(db), "user_id", "left")
        .where(prefs.type_enabled(F.col("_prefs"), "payment_enabled"))
    )
    return j.select(
        "payment_id", "user_id", "reservation_id", prefs.change_channel(F.col("_prefs")).alias("method"), "amount",
        F.coalesce(F.col("ticket_number"), F.col("reservation_id").cast("string")).alias("ticket_ref"),
        F.col("ts").alias("created_at"),
    )


def notify_registered(new_users: DataFrame) -> DataFrame:
    """Welcome e-mails for newly registered active users (any role); preferences do not matter."""
    return new_users.where(F.col("status") == 1).select(
        "user_id", F.lit("Registration").alias("notification_type"), F.lit("Email").alias("method"),
        F.lit("Pending").alias("status"), "created_at",
    )


def reservation_audit_log(changes: DataFrame) -> DataFrame:
    """Created, PaymentCompleted and Cancelled audit rows; admin changes and deletes write none."""
    cancelled = (F.col("op") == "update") & (F.col("before.status") != "Cancelled") & (F.col("after.status") == "Cancelled")
    paid = (F.col("op") == "update") & (F.col("before.payment_status") != "Paid") & (F.col("after.payment_status") == "Paid")
    action = (
        F.when(F.col("op") == "insert", "Created").when(cancelled, "Cancelled").when(paid, "PaymentCompleted")
    )
    logged = changes.where(~F.col("actor").eqNullSafe(F.lit("admin")) & action.isNotNull()).select(
        "event_id", "reservation_id", action.alias("action"), F.col("after.user_id").alias("performed_by"),
        F.col("ts").alias("log_date"),
    )
    return distinct_events(logged)


RESERVATION_AUDIT_LOG_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM reservation_changes WHERE actor IS DISTINCT FROM 'admin'),
a AS (
  SELECT ev.*, CASE WHEN op = 'insert' THEN 'Created'
    WHEN op = 'update' AND before.status <> 'Cancelled' AND after.status = 'Cancelled' THEN 'Cancelled'
    WHEN op = 'update' AND before.payment_status <> 'Paid' AND after.payment_status = 'Paid' THEN 'PaymentCompleted'
    END AS action FROM ev)
SELECT event_id, reservation_id, action, after.user_id AS performed_by, ts AS log_date FROM a WHERE action IS NOT NULL
"""


def card_audit_log(requests: DataFrame) -> DataFrame:
    """Masked card details of purchases (bookings with mode 1, and payments) that carry a card number."""
    r = distinct_events(requests.where(
        F.col("card_number").isNotNull()
        & (((F.col("action") == "book") & (F.col("mode") == 1)) | (F.col("action") == "pay"))
    ), "request_id")
    digits = F.regexp_replace("card_number", r"[^0-9]", "")
    return r.select(
        "request_id", "reservation_id", F.concat(F.lit("**** **** **** "), F.right(digits, F.lit(4))).alias("masked"),
        F.trim("card_holder").alias("holder"), F.col("card_expiry").alias("expiry"),
    )


CARD_AUDIT_LOG_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM ticket_requests)
SELECT request_id, reservation_id, '**** **** **** ' || right(regexp_replace(card_number, '[^0-9]', '', 'g'), 4) AS masked,
  trim(card_holder) AS holder, card_expiry AS expiry
FROM r WHERE card_number IS NOT NULL AND ((action = 'book' AND mode = 1) OR action = 'pay')
"""


# ------------------------------------------------------------------ merging

_IMAGE = [f.name for f in SCHEMAS["reservation_changes"]["after"].dataType.fields]


def merge_reservation_changes(db: Snapshot, changes: DataFrame | None = None) -> DataFrame:
    """The reservations table as of the end of the feed.

    Per reservation the highest-seq event decides: insert or update gives its
    after image, delete removes the row; reservations the feed never names
    keep their snapshot row.  Replays count once, so merging twice gives the
    same table.
    """
    feed = db.reservation_changes if changes is None else changes
    last = feed.groupBy("reservation_id").agg(
        F.max_by(F.struct("op", "after"), "seq").alias("_last")
    )
    snap = db.reservations
    j = snap.withColumn("_snap", F.lit(True)).join(last, "reservation_id", "full")
    decided = F.col("_last").isNotNull()
    keep = F.when(decided, F.col("_last.op") != "delete").otherwise(F.lit(True))
    cols = [F.col("reservation_id")] + [
        F.when(decided, F.col(f"_last.after.{c}")).otherwise(F.col(c)).alias(c) for c in _IMAGE
    ]
    return j.where(keep).select(*cols).select(*snap.columns)


MERGE_RESERVATION_CHANGES_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM reservation_changes),
picked AS (SELECT reservation_id, arg_max({'op': op, 'after': after}, seq) AS l FROM ev GROUP BY reservation_id),
last AS (SELECT reservation_id, l.op AS op, l.after AS after FROM picked)
SELECT r.reservation_id, r.trip_id, r.seat_id, r.user_id, r.reservation_date, r.status, r.payment_status,
  r.cancel_reason_id, r.ticket_number
FROM reservations r WHERE r.reservation_id NOT IN (SELECT reservation_id FROM last)
UNION ALL
SELECT reservation_id, after.trip_id, after.seat_id, after.user_id, after.reservation_date, after.status,
  after.payment_status, after.cancel_reason_id, after.ticket_number
FROM last WHERE op <> 'delete'
"""


def reservation_versions(db: Snapshot, changes: DataFrame | None = None, block: int = 1 << 20) -> JobOutput:
    """Every version of each reservation with the time it held: from ``valid_from`` until before ``valid_to``.

    The snapshot row comes first, without a beginning. Each event ends the version before it, and all but deletions
    start one. An event that was late counts from the latest time seen before it, so versions never overlap. Events of
    a reservation are followed within blocks of ``seq`` and then from block to block, so no history is sorted in one
    task. The history is written anew from the same feed, so a rerun adds nothing.
    """
    feed = db.reservation_changes if changes is None else changes
    first = db.reservations.select("reservation_id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"),
                                   F.lit(True).alias("starts"), F.struct(*_IMAGE).alias("image"))
    events = first.unionByName(distinct_events(feed).select(
        "reservation_id", "seq", "ts", (F.col("op") != "delete").alias("starts"), F.col("after").alias("image")))
    events = events.withColumn("_block", F.coalesce(F.floor(F.col("seq") / block), F.lit(-1)))
    key, order = ["reservation_id", "_block"], F.asc_nulls_first("seq")
    inside = Window.partitionBy(*key).orderBy(order)
    started = F.col("starts").cast("int")
    followed = events.select("*", F.max("ts").over(inside).alias("_latest"), F.sum(started).over(inside).alias("_nth"),
                             F.lead("ts").over(inside).alias("_next"))
    across = Window.partitionBy("reservation_id").orderBy("_block")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*key).agg(F.max("ts").alias("_max"), F.sum(started).alias("_n"), F.min_by("ts", "seq").alias("_first")).select(
        *key, F.max("_max").over(earlier).alias("_latest_before"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.lead("_first").over(across).alias("_next_block"))
    since, until = F.greatest("_latest", "_latest_before"), F.coalesce("_next", "_next_block")
    versions = followed.join(blocks, key).where("starts").select(
        "reservation_id", (F.col("_before") + F.col("_nth")).cast("int").alias("version"),
        F.when(F.col("seq").isNotNull(), since).alias("valid_from"),
        F.when(until.isNotNull(), F.greatest(until, since)).alias("valid_to"), *[F.col(f"image.{c}").alias(c) for c in _IMAGE])
    return JobOutput(versions, tables={"reservation_versions": versions})


def route_revenue_after_changes(db: Snapshot) -> DataFrame:
    """Route revenue over reservations brought up to date by the change feed."""
    return route_revenue(db, reservations=merge_reservation_changes(db))


# ------------------------------------------------------------------------ jobs

def occupy_seats_job(spark: SparkSession, path: str) -> DataFrame:
    db = Snapshot(spark, path)
    return occupy_seats(db, db.reservation_changes).drop("trip_id", "seat_id")


def release_seats_job(spark: SparkSession, path: str) -> DataFrame:
    db = Snapshot(spark, path)
    return release_seats(db, db.reservation_changes).drop("trip_id", "seat_id")


def expand_trip_seats_job(spark: SparkSession, path: str) -> DataFrame:
    return expand_trip_seats(Snapshot(spark, path)).select("trip_id", "seat_id", "is_reserved")


def assign_ticket_numbers_job(spark: SparkSession, path: str) -> DataFrame:
    return assign_ticket_numbers(Snapshot(spark, path).reservations).select("reservation_id", "ticket_number", "assigned")


def notify_reserved_job(spark: SparkSession, path: str) -> DataFrame:
    db = Snapshot(spark, path)
    return notify_reserved(db, db.reservation_changes)


def notify_cancelled_job(spark: SparkSession, path: str) -> DataFrame:
    db = Snapshot(spark, path)
    return notify_cancelled(db, db.reservation_changes)


def reservation_audit_log_job(spark: SparkSession, path: str) -> DataFrame:
    return reservation_audit_log(Snapshot(spark, path).reservation_changes)


def card_audit_log_job(spark: SparkSession, path: str) -> DataFrame:
    return card_audit_log(Snapshot(spark, path).ticket_requests)


def merge_reservation_changes_job(spark: SparkSession, path: str) -> DataFrame:
    return merge_reservation_changes(Snapshot(spark, path))


def route_revenue_after_changes_job(spark: SparkSession, path: str) -> DataFrame:
    return route_revenue_after_changes(Snapshot(spark, path))


def reservation_versions_job(spark: SparkSession, path: str) -> DataFrame:
    return reservation_versions(Snapshot(spark, path)).result
