"""Fleet jobs: bulk vehicle registration with generated seats, and vehicle patches.

Plates compare exactly (case and trailing spaces count).  A new vehicle's
seats are generated with ``explode(sequence(1, n))`` after non-positive seat
counts are rejected (``sequence(1, 0)`` would count down).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions import clock
from seatwise.operators.ranking import first_wins
from seatwise.sources.schemas import ROLE_COMPANY, SCHEMAS, VEHICLE_TYPES
from seatwise.sources.sinks import JobOutput
from seatwise.sources.snapshot import Snapshot

# Seat ids of generated seats: vehicle id * SEAT_ID_BASE + seat number.
SEAT_ID_BASE = 10000


def _judge(df: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    reason = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason)


def add_vehicles(db: Snapshot, requests: DataFrame, as_of=None) -> JobOutput:
    """Register vehicles (new_vehicle_id, plate_or_code, vehicle_type, company_id, seats[, seq]).

    Rules in order: blank plate, unknown type, seat count not positive, plate
    already used by a vehicle or by an earlier accepted request.  Accepted
    vehicles get seats 1..n: even numbers on the aisle, odd ones at the window.
    """
    req = requests if "seq" in requests.columns else requests.withColumn("seq", F.col("new_vehicle_id"))
    plates = db.vehicles.where(F.col("plate_or_code").isNotNull()).select(
        "plate_or_code", F.lit(True).alias("_used")
    ).distinct()
    j = req.join(plates, "plate_or_code", "left")
    judged = _judge(j, [
        (F.col("plate_or_code").isNull() | (F.trim("plate_or_code") == ""), "blank_plate"),
        (~F.coalesce(F.col("vehicle_type").isin(*VEHICLE_TYPES), F.lit(False)), "bad_type"),
        (F.col("seats").isNull() | (F.col("seats") <= 0), "bad_seats"),
        (F.col("_used").isNotNull(), "duplicate_plate"),
    ])
    valid = first_wins(judged.where(F.col("reason").isNull()), ["plate_or_code"], "seq")
    decided = judged.where(F.col("reason").isNotNull()).withColumn("wins", F.lit(False)).unionByName(
        valid.withColumn("reason", F.when(~F.col("wins"), F.lit("duplicate_plate")))
    )
    accepted = F.col("reason").isNull()
    outcome = decided.select(
        "new_vehicle_id", accepted.alias("accepted"), "reason",
        F.when(accepted, F.col("seats")).otherwise(F.lit(0)).cast("int").alias("seats_created"),
    )
    won = decided.where(accepted)
    vehicles = won.select(
        F.col("new_vehicle_id").alias("vehicle_id"), "vehicle_type", "plate_or_code",
        F.col("seats").cast("int").alias("seat_count"), F.lit(True).alias("active"),
        clock.ts_lit(as_of).alias("created_at"), F.col("company_id").cast("bigint"),
        F.lit(None).cast("string").alias("model"), F.lit(None).cast("string").alias("layout_type"),
    )
    seats = won.select("new_vehicle_id", F.explode(F.sequence(F.lit(1), F.col("seats"))).alias("n")).select(
        (F.col("new_vehicle_id") * SEAT_ID_BASE + F.col("n")).alias("seat_id"), F.col("new_vehicle_id").alias("vehicle_id"),
        F.lit(None).cast("int").alias("wagon_no"), F.col("n").cast("string").alias("seat_no"),
        F.when(F.col("n") % 2 == 0, "Aisle").otherwise("Window").alias("seat_position"), F.lit(True).alias("is_active"),
    )
    return JobOutput(result=outcome, appends={"vehicles": vehicles, "seats": seats})


def update_vehicles(db: Snapshot, requests: DataFrame) -> JobOutput:
    """Patch vehicles (vehicle_id, seq, plate_or_code, vehicle_type, active, company_id).

    NULL keeps a field and owner -1 clears it.  Rules: unknown vehicle; plate
    used by another vehicle (or claimed by an earlier accepted patch); a new
    owner that is not a company account; a type other than Bus or Train.  One
    patch per vehicle counts (the highest seq; earlier ones are 'superseded').
    """
    req = requests
    for c, t in (("plate_or_code", "string"), ("vehicle_type", "string"), ("active", "boolean"), ("company_id", "bigint")):
        if c not in req.columns:
            req = req.withColumn(c, F.lit(None).cast(t))
    latest = req.groupBy("vehicle_id").agg(F.max("seq").alias("seq")).withColumn("_latest", F.lit(True))
    req = req.join(latest, ["vehicle_id", "seq"], "left")
    cur = db.vehicles.select("vehicle_id", F.lit(True).alias("_found"), *[
        F.col(c).alias(f"_old_{c}") for c in ("plate_or_code", "vehicle_type", "active", "company_id")
    ])
    plate_owner = db.vehicles.where(F.col("plate_or_code").isNotNull()).groupBy("plate_or_code").agg(
        F.min("vehicle_id").alias("_plate_vehicle"), F.max("vehicle_id").alias("_plate_vehicle_max")
    )
    companies = db.users.where(F.col("role_id") == ROLE_COMPANY).select(
        F.col("user_id").alias("company_id"), F.lit(True).alias("_company")
    )
    j = req.join(cur, "vehicle_id", "left").join(plate_owner, "plate_or_code", "left").join(companies, "company_id", "left")
    other_holds = F.col("_plate_vehicle").isNotNull() & (
        (F.col("_plate_vehicle") != F.col("vehicle_id")) | (F.col("_plate_vehicle_max") != F.col("vehicle_id"))
    )
    judged = _judge(j, [
        (F.col("_latest").isNull(), "superseded"),
        (F.col("_found").isNull(), "unknown_vehicle"),
        (F.col("plate_or_code").isNotNull() & other_holds, "duplicate_plate"),
        (F.col("company_id").isNotNull() & (F.col("company_id") != -1) & F.col("_company").isNull(), "not_company"),
        (F.col("vehicle_type").isNotNull() & ~F.col("vehicle_type").isin(*VEHICLE_TYPES), "bad_type"),
    ])
    claims = first_wins(judged.where(F.col("reason").isNull() & F.col("plate_or_code").isNotNull()),
                        ["plate_or_code"], "seq", flag="_claim")
    judged = judged.join(claims.select("vehicle_id", "seq", "_claim"), ["vehicle_id", "seq"], "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & ~F.coalesce(F.col("_claim"), F.lit(True)), F.lit("duplicate_plate"))
        .otherwise(F.col("reason"))
    )
    accepted = F.col("reason").isNull()
    owner = F.when(F.col("company_id") == -1, F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("company_id"), F.col("_old_company_id"))
    )
    result = judged.select(
        "vehicle_id", "seq", accepted.alias("accepted"), "reason",
        F.when(accepted, F.coalesce(F.col("plate_or_code"), F.col("_old_plate_or_code"))).otherwise(F.col("_old_plate_or_code")).alias("plate_or_code"),
        F.when(accepted, F.coalesce(F.col("vehicle_type"), F.col("_old_vehicle_type"))).otherwise(F.col("_old_vehicle_type")).alias("vehicle_type"),
        F.when(accepted, F.coalesce(F.col("active"), F.col("_old_active"))).otherwise(F.col("_old_active")).alias("active"),
        F.when(accepted, owner).otherwise(F.col("_old_company_id")).alias("company_id"),
    )
    patched = result.where(F.col("accepted")).drop("seq", "accepted", "reason")
    cols = SCHEMAS["vehicles"].fieldNames()
    untouched = db.vehicles.join(patched.select("vehicle_id"), "vehicle_id", "left_anti")
    rest = db.vehicles.select("vehicle_id", *[c for c in cols if c not in patched.columns])
    table = untouched.unionByName(patched.join(rest, "vehicle_id").select(*cols))
    return JobOutput(result=result, tables={"vehicles": table})
