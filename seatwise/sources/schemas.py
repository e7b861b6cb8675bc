"""Declared schemas of the ticketing tables and the defaults the schema declares.

Ids are ``bigint``, money is ``decimal(10,2)``, timestamps carry no zone
(``timestamp_ntz``) and times of day are ``int`` seconds since midnight.
Nothing is inferred from the files: every scan applies these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(18, 2)
TS = T.TimestampNTZType()

PREFERENCES = T.StructType(
    [
        T.StructField("email_enabled", T.BooleanType()),
        T.StructField("sms_enabled", T.BooleanType()),
        T.StructField("reservation_enabled", T.BooleanType()),
        T.StructField("payment_enabled", T.BooleanType()),
        T.StructField("cancellation_enabled", T.BooleanType()),
        T.StructField("reminder_enabled", T.BooleanType()),
        T.StructField("updated_at", TS),
    ]
)

RESERVATION_IMAGE = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("seat_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("reservation_date", TS),
        T.StructField("status", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("cancel_reason_id", T.LongType()),
        T.StructField("ticket_number", T.StringType()),
    ]
)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in cols])


L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "cities": _struct(("city_id", L), ("city_name", S)),
    "stops": _struct(("stop_id", L), ("kind", S), ("city_id", L), ("stop_name", S), ("address", S)),
    "users": _struct(
        ("user_id", L), ("role_id", I), ("full_name", S), ("email", S), ("phone", S),
        ("created_at", TS), ("status", I), ("preferences", PREFERENCES),
    ),
    "vehicles": _struct(
        ("vehicle_id", L), ("vehicle_type", S), ("plate_or_code", S), ("seat_count", I),
        ("active", B), ("created_at", TS), ("company_id", L), ("model", S), ("layout_type", S),
    ),
    "seats": _struct(
        ("seat_id", L), ("vehicle_id", L), ("wagon_no", I), ("seat_no", S),
        ("seat_position", S), ("is_active", B),
    ),
    "trips": _struct(
        ("trip_id", L), ("vehicle_id", L), ("from_city_id", L), ("to_city_id", L),
        ("departure_terminal_id", L), ("arrival_terminal_id", L),
        ("departure_station_id", L), ("arrival_station_id", L),
        ("departure_date", D), ("departure_time", I), ("arrival_date", D), ("arrival_time", I),
        ("price", MONEY), ("status", I), ("created_at", TS),
    ),
    "trip_seats": _struct(
        ("trip_seat_id", L), ("trip_id", L), ("seat_id", L), ("is_reserved", B), ("reserved_at", TS),
    ),
    "reservations": _struct(
        ("reservation_id", L), ("trip_id", L), ("seat_id", L), ("user_id", L),
        ("reservation_date", TS), ("status", S), ("payment_status", S),
        ("cancel_reason_id", L), ("ticket_number", S),
    ),
    "payments": _struct(
        ("payment_id", L), ("reservation_id", L), ("amount", MONEY), ("payment_date", TS),
        ("payment_method", S), ("status", S), ("transaction_ref", S),
    ),
    "notification_queue": _struct(
        ("notification_id", L), ("user_id", L), ("notification_type", S),
        ("notification_method", S), ("subject", S), ("message", S), ("status", S),
        ("created_at", TS), ("sent_at", TS), ("retry_count", I), ("error_message", S),
        ("related_reservation_id", L),
    ),
    "ticket_requests": _struct(
        ("request_id", L), ("seq", L), ("requested_at", TS), ("action", S),
        ("reservation_id", L), ("trip_id", L), ("seat_id", L), ("user_id", L),
        ("price", MONEY), ("payment_method", S), ("mode", I), ("card_number", S), ("card_holder", S),
        ("card_expiry", S), ("cancel_reason_id", L), ("actor", S),
    ),
    "reservation_changes": _struct(
        ("event_id", L), ("reservation_id", L), ("op", S), ("before", RESERVATION_IMAGE),
        ("after", RESERVATION_IMAGE), ("seq", L), ("ts", TS), ("actor", S),
    ),
}

# Tables that every snapshot holds.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

SCHEMAS |= {
    "delivery_results": _struct(
        ("result_id", L), ("notification_id", L), ("poll_no", I), ("reported_at", TS), ("delivered", B), ("error_message", S),
    ),
    "cancellation_reasons": _struct(("reason_id", L), ("reason_text", S)),
}

# Declared column defaults of the ticketing schema: (table, column) -> value.
# They replace NULL only, when the typed tables are materialised.
DEFAULTS: dict[str, dict[str, object]] = {
    "vehicles": {"seat_count": 0, "active": True},
    "seats": {"is_active": True},
    "trips": {"price": "0.00", "status": 1},
    "trip_seats": {"is_reserved": False},
    "reservations": {"status": "Reserved", "payment_status": "Pending"},
    "payments": {"status": "Completed"},
    "users": {"status": 1},
    "notification_queue": {"status": "Pending", "retry_count": 0},
}

# Stored status codes of the ticketing schema.
RESERVATION_STATUSES = ("Reserved", "Cancelled", "Completed", "Confirmed")
RESERVATION_PAYMENT_STATUSES = ("Pending", "Paid", "Refunded")
PAYMENT_STATUSES = ("Completed", "Failed", "Refunded", "Pending")
VEHICLE_TYPES = ("Bus", "Train")
OUTBOX_STATUSES = ("Pending", "Sent", "Failed")
OUTBOX_METHODS = ("Email", "SMS", "Both")

ROLE_ADMIN, ROLE_CUSTOMER, ROLE_COMPANY = 1, 2, 3
ROLE_NAMES = {ROLE_ADMIN: "Admin", ROLE_CUSTOMER: "Customer", ROLE_COMPANY: "Company"}

# Default payment method when a request names none ("credit card" in Turkish).
DEFAULT_PAYMENT_METHOD = "Kredi Kartı"
