"""Secrets in texts, and weaker parts of credentials where their counterparts stand nearby.

Three kinds are reported wherever they occur: assignments of a password or key, access identifiers and
long hexadecimal strings. A user name, a short password or an address says little alone. These weak
parts are joined by position and reported only if the parts that complete them are there, with at most
``SCOPE`` characters from the end of one to the start of the other. Everything runs as DataFrame expressions; positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCOPE = 200
LEAST_VALUE = 8

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Named values that only together make a credential: who, with what, and where.
IDENTIFIER = r"user(?:_?name)?|login|account|client_?id|access_?key_?id"
SHORT_SECRET = r"pwd|pass|passphrase|private_?key|auth_?key|secret_?key|secret_?access_?key"
ENDPOINT = r"host|server|endpoint|base_?url"
WEAK = (
    rf"""(?i)(?<![A-Za-z0-9])(?:(?:{IDENTIFIER}|{SHORT_SECRET}|{ENDPOINT})["']?\x20*[:=]\x20*["']?[A-Za-z0-9@:/+_.-]{{3,}}"""
    r"""|https?://[A-Za-z0-9][A-Za-z0-9:/_.-]+)"""
)
BASE_KINDS = ("assign", "access", "hex")


def _matches(kind: str, pattern: str) -> Column:
    """Every match with the length of the text since the one before."""
    text = F.col("text")
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(m["gap"]).alias("gap"), m["match"].alias("match")
    ))
    return F.when(text.rlike(pattern), F.filter(rows, lambda m: m["match"].isNotNull()))


def credential_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: its findings as structs (start, rank, kind, end), in order.

    Kinds are assign, access and hex, and the linked weak parts identifier, secret and endpoint. ``end`` is
    exclusive. NULL texts count as empty; rows without findings have an empty array.
    """
    none = F.array().cast("array<struct<kind:string,nth:int,gap:int,match:string>>")
    kinds = (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("weak", WEAK))
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id",
        F.explode_outer(F.concat(*[F.coalesce(_matches(k, p), none) for k, p in kinds])).alias("m"),
    ).select("row", "doc_id", "m.*")

    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far)).select(
        "row", "doc_id", "match", (F.col("end") - F.length("match")).alias("start"), "end",
        F.when((F.col("kind") == "assign") & (F.length(F.regexp_extract("match", ASSIGN, 2)) < LEAST_VALUE), "secret")
        .when(F.col("kind") != "weak", F.col("kind"))
        .when(F.col("match").rlike(rf"(?i)^(?:{IDENTIFIER})[^A-Za-z0-9]"), "identifier")
        .when(F.col("match").rlike(rf"(?i)^(?:{SHORT_SECRET})[^A-Za-z0-9]"), "secret")
        .otherwise("endpoint").alias("kind"),
    )
    # The interval join, linear in the number of parts: of those that start before a part the one that ends last
    # is nearest, of those that start after it the first.
    before, after = (Window.partitionBy("row").orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                     for o in (F.asc("start"), F.desc("start")))

    def here(*kinds: str) -> Column:
        of_kind = lambda position: F.when(F.col("kind").isin(*kinds), F.col(position))
        return F.coalesce(F.max(of_kind("end")).over(before) >= F.col("start") - SCOPE, F.lit(False)) | F.coalesce(
            F.min(of_kind("start")).over(after) <= F.col("end") + SCOPE, F.lit(False))

    names, secrets = here("identifier", "access"), here("secret", "assign", "hex")
    linked = placed.withColumn("names", names).withColumn("secrets", secrets)
    reported = F.col("match").isNotNull() & (
        F.col("kind").isin(*BASE_KINDS)
        | ((F.col("kind") == "identifier") & F.col("secrets"))
        | ((F.col("kind") == "secret") & F.col("names"))
        | ((F.col("kind") == "endpoint") & F.col("names") & F.col("secrets"))
    )
    order = F.array(*[F.lit(k) for k in (*BASE_KINDS, "identifier", "secret", "endpoint")])
    span = F.struct("start", F.array_position(order, F.col("kind")).alias("rank"), "kind", "end")
    return linked.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.when(reported, span))).alias("spans")).drop("row")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_spans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document: counts, a digest of the certain findings, and all spans."""
    found = credential_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
