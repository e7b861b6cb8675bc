"""Account jobs: sign-up, profile edits, activation, hard deletes and notification preferences.

Sign-up and profile edits normalise text with built-in string functions and
validate with regular expressions; competing claims on one e-mail address are
settled by ``first_wins`` (lowest request id or seq).  Batch semantics: every
request is validated against the starting snapshot, one request per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import clock
from seatwise.operators.ranking import first_wins
from seatwise.plans.outbox import outbox_rows
from seatwise.sources.schemas import PREFERENCES, ROLE_COMPANY, ROLE_CUSTOMER, SCHEMAS
from seatwise.sources.sinks import JobOutput
from seatwise.sources.snapshot import Snapshot

# Sign-up format rules: an e-mail is local@domain.tld without spaces; a phone
# has 10 to 13 digits once spaces and '+' are removed; a name has 3 characters.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
PHONE_PATTERN = r"^[0-9]{10,13}$"
MIN_NAME_LENGTH = 3


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def _judge(df: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    reason = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason)


def normalised_email(col: Column) -> Column:
    return F.lower(F.trim(col))


def phone_digits(col: Column) -> Column:
    return F.regexp_replace(col, r"[\s+]", "")


# ------------------------------------------------------------------- sign-up

def register_users(db: Snapshot, requests: DataFrame, as_of=None) -> JobOutput:
    """Sign-up requests (request_id, full_name, email, phone, role); the first request per e-mail wins."""
    existing = db.users.select(F.lower("email").alias("email"), F.lit(True).alias("_taken")).distinct()
    req = requests.withColumn("_raw_email", F.col("email")).withColumn("email", normalised_email(F.col("email")))
    req = req.join(existing, "email", "left")
    role = F.lower(F.trim(F.coalesce(F.col("role"), F.lit(""))))
    judged = _judge(req, [
        (_blank(F.col("full_name")) | _blank(F.col("_raw_email")) | _blank(F.col("phone")), "blank_field"),
        ((F.length(F.trim("full_name")) < MIN_NAME_LENGTH) | ~F.col("email").rlike(EMAIL_PATTERN)
         | ~phone_digits(F.col("phone")).rlike(PHONE_PATTERN), "bad_format"),
        (F.col("_taken").isNotNull(), "email_taken"),
        (role == "admin", "role_not_allowed"),
    ])
    valid = first_wins(judged.where(F.col("reason").isNull()), ["email"], "request_id")
    decided = judged.where(F.col("reason").isNotNull()).withColumn("wins", F.lit(False)).unionByName(
        valid.withColumn("reason", F.when(~F.col("wins"), F.lit("email_taken")))
    )
    accepted = F.col("reason").isNull()
    outcome = decided.select("request_id", accepted.alias("accepted"), "reason", "email")
    won = decided.where(accepted)
    now = clock.ts_lit(as_of)
    new_users = won.select(
        F.col("request_id").alias("user_id"),
        F.when(role == "company", F.lit(ROLE_COMPANY)).otherwise(F.lit(ROLE_CUSTOMER)).cast("int").alias("role_id"),
        F.trim("full_name").alias("full_name"), "email", F.trim("phone").alias("phone"), now.alias("created_at"),
        F.lit(1).alias("status"), F.lit(None).cast(PREFERENCES).alias("preferences"),
    )
    welcome = outbox_rows(new_users, F.col("user_id") * 10 + 3, F.col("user_id"), F.lit("Registration"),
                          F.lit("Email"), F.col("created_at"))
    return JobOutput(result=outcome, appends={"users": new_users, "notification_queue": welcome})


# -------------------------------------------------------------- profile edits

def update_users(db: Snapshot, requests: DataFrame) -> JobOutput:
    """Profile edits (request_id, seq, user_id, full_name, email, phone, self_service).

    Blank or NULL keeps a field; an e-mail held by another user is refused;
    self-service edits need an active account.  One request per user counts
    (the highest seq; earlier ones are 'superseded'); two accepted edits
    claiming the same new e-mail are settled by seq.
    """
    req = requests if "self_service" in requests.columns else requests.withColumn("self_service", F.lit(False))
    latest = req.groupBy("user_id").agg(F.max("seq").alias("seq")).withColumn("_latest", F.lit(True))
    req = req.join(latest, ["user_id", "seq"], "left")
    users = db.users.select("user_id", F.col("status").alias("_status"), F.col("full_name").alias("_name"),
                            F.col("email").alias("_email"), F.col("phone").alias("_phone"), F.lit(True).alias("_found"))
    owners = db.users.select(F.lower("email").alias("_new_email"), F.col("user_id").alias("_holder"))
    new_email = F.when(_blank(F.col("email")), F.lit(None)).otherwise(normalised_email(F.col("email")))
    j = req.join(users, "user_id", "left").withColumn("_new_email", new_email).join(owners, "_new_email", "left")
    judged = _judge(j, [
        (F.col("_latest").isNull(), "superseded"),
        (F.col("_found").isNull(), "unknown_user"),
        (F.coalesce(F.col("self_service"), F.lit(False)) & (F.col("_status") != 1), "inactive_user"),
        (F.col("_holder").isNotNull() & (F.col("_holder") != F.col("user_id")), "email_taken"),
    ])
    claims = first_wins(judged.where(F.col("reason").isNull() & F.col("_new_email").isNotNull()), ["_new_email"], "seq",
                        flag="_claim")
    judged = judged.join(claims.select("request_id", "_claim"), "request_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & ~F.coalesce(F.col("_claim"), F.lit(True)), F.lit("email_taken"))
        .otherwise(F.col("reason"))
    )
    accepted = F.col("reason").isNull()

    def kept(new: Column, old: str) -> Column:
        return F.when(accepted & ~_blank(new), F.trim(new)).otherwise(F.col(old))

    result = judged.select(
        "request_id", "user_id", accepted.alias("accepted"), "reason",
        kept(F.col("full_name"), "_name").alias("full_name"),
        F.when(accepted & F.col("_new_email").isNotNull(), F.col("_new_email")).otherwise(F.col("_email")).alias("email"),
        kept(F.col("phone"), "_phone").alias("phone"),
    )
    changes = result.where(F.col("accepted")).select(
        "user_id", F.col("full_name").alias("_n"), F.col("email").alias("_e"), F.col("phone").alias("_p")
    )
    table = db.users.join(changes, "user_id", "left").select(*[
        F.coalesce(F.col(alias), F.col(c)).alias(c) if alias else F.col(c)
        for c, alias in ((c, {"full_name": "_n", "email": "_e", "phone": "_p"}.get(c)) for c in SCHEMAS["users"].fieldNames())
    ])
    return JobOutput(result=result, tables={"users": table})


# ------------------------------------------------------------------- status

def set_user_status(db: Snapshot, requests: DataFrame) -> JobOutput:
    """Activate or deactivate accounts (user_id, new_status, seq); the last request per user wins."""
    last = requests.groupBy("user_id").agg(F.max_by("new_status", "seq").alias("_new"))
    j = db.users.join(last, "user_id", "left")
    status = F.coalesce(F.col("_new"), F.col("status")).cast("int")
    result = j.select("user_id", status.alias("status"), (~status.eqNullSafe(F.col("status"))).alias("changed"))
    table = j.withColumn("status", status).select(*SCHEMAS["users"].fieldNames())
    return JobOutput(result=result, tables={"users": table})


# -------------------------------------------------------------- hard delete

def delete_rows(db: Snapshot, reservation_keys: DataFrame, user_keys: DataFrame) -> JobOutput:
    """Delete reservations with their payments, and users no longer referenced.

    A user is kept ('referenced') while any reservation (after this run's
    reservation deletes), owned vehicle or outbox row still names it.
    """
    rk = reservation_keys.select(F.col("key").alias("reservation_id")).distinct()
    pay_counts = db.payments.join(rk, "reservation_id", "left_semi").groupBy("reservation_id").agg(
        F.count("*").alias("_n")
    )
    existing_res = db.reservations.select("reservation_id").join(rk, "reservation_id", "left_semi")
    res_out = rk.join(existing_res.withColumn("_found", F.lit(True)), "reservation_id", "left").join(
        pay_counts, "reservation_id", "left"
    ).select(
        F.lit("reservation").alias("entity"), F.col("reservation_id").alias("key"),
        F.coalesce(F.col("_found"), F.lit(False)).alias("deleted"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("payments_deleted"),
    )
    reservations = db.reservations.join(rk, "reservation_id", "left_anti")
    payments = db.payments.join(rk, "reservation_id", "left_anti")
    referenced = (
        reservations.select("user_id")
        .unionByName(db.vehicles.where(F.col("company_id").isNotNull()).select(F.col("company_id").alias("user_id")))
        .unionByName(db.notification_queue.select("user_id"))
        .distinct().withColumn("_ref", F.lit(True))
    )
    uk = user_keys.select(F.col("key").alias("user_id")).distinct()
    users_found = db.users.select("user_id").join(uk, "user_id", "left_semi").withColumn("_found", F.lit(True))
    judged = uk.join(users_found, "user_id", "left").join(referenced, "user_id", "left")
    deletable = F.coalesce(F.col("_found"), F.lit(False)) & F.col("_ref").isNull()
    user_out = judged.select(
        F.lit("user").alias("entity"), F.col("user_id").alias("key"), deletable.alias("deleted"),
        F.lit(0).cast("bigint").alias("payments_deleted"),
    )
    gone = judged.where(deletable).select("user_id")
    users = db.users.join(gone, "user_id", "left_anti")
    return JobOutput(result=res_out.unionByName(user_out),
                     tables={"reservations": reservations, "payments": payments, "users": users})


# -------------------------------------------------------------- preferences

_FLAGS = [f.name for f in PREFERENCES.fields if f.name != "updated_at"]


def upsert_preferences(db: Snapshot, requests: DataFrame, as_of=None) -> JobOutput:
    """Create default preferences where missing, or overwrite them from an update (SMS forced off).

    ``requests``: (user_id, kind 'create' or 'update', and the six flags for
    updates).  A create for a user who already has preferences changes nothing.
    """
    now = clock.ts_lit(as_of)
    req = requests
    for f in _FLAGS:
        if f not in req.columns:
            req = req.withColumn(f, F.lit(None).cast("boolean"))
    last = req.groupBy("user_id").agg(F.max_by(F.struct("kind", *_FLAGS), F.col("kind") == "update").alias("_r"))
    j = db.users.select("user_id", "preferences").join(last, "user_id", "left")
    kind = F.col("_r.kind")
    stored = F.col("preferences")
    defaults = {f: F.lit(f != "sms_enabled") for f in _FLAGS}
    created = F.struct(*[defaults[f].alias(f) for f in _FLAGS])
    updated = F.struct(*[(F.lit(False) if f == "sms_enabled" else F.coalesce(F.col(f"_r.{f}"), F.lit(True))).alias(f)
                         for f in _FLAGS])
    current = F.struct(*[stored.getField(f).alias(f) for f in _FLAGS])
    flags = (
        F.when(kind == "update", updated)
        .when((kind == "create") & stored.isNull(), created)
        .otherwise(F.when(stored.isNotNull(), current))
    )
    changed = ~flags.eqNullSafe(F.when(stored.isNotNull(), current))
    result_prefs = F.when(changed, F.struct(*[flags.getField(f).alias(f) for f in _FLAGS], now.alias("updated_at"))) \
        .otherwise(stored)
    result = j.select("user_id", result_prefs.cast(PREFERENCES).alias("preferences"), changed.alias("changed"))
    table = db.users.drop("preferences").join(result.select("user_id", "preferences"), "user_id").select(
        *SCHEMAS["users"].fieldNames()
    )
    return JobOutput(result=result, tables={"users": table})
