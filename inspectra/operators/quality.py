"""Row validation with quarantine, late-record separation and current listing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.prepare import listing_fields

# Grade letters an inspection row may carry: A, B, C; P (pending),
# Z (grade pending), N (not yet graded).
KNOWN_GRADES = ("A", "B", "C", "P", "Z", "N")

VALIDATION_RULES = ("bad_date", "negative_score", "unknown_grade", "unknown_code", "bad_phone")


def flag_rule_failures(inspections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of the rules the row breaks (empty when clean).

    unknown_code is a left join to the code catalog (a dimension table; the
    planner broadcasts it when its measured size is small).
    """
    codes = catalog.select(F.col("violation_code").alias("_known_code")).distinct()
    joined = inspections.join(codes, inspections["violation_code"] == codes["_known_code"], "left")
    checks = {
        "bad_date": C.parse_date("inspection_date").isNull(),
        "negative_score": F.coalesce(F.col("score") < 0, F.lit(False)),
        "unknown_grade": F.col("grade").isNotNull() & ~F.col("grade").isin(*KNOWN_GRADES),
        "unknown_code": F.col("violation_code").isNotNull() & F.col("_known_code").isNull(),
        "bad_phone": F.col("phone").isNotNull() & ~F.col("phone").rlike(r"^[0-9]{10}\z"),
    }
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return joined.select(*inspections.columns, failed.alias("failed_rules"))


def rule_failure_counts(flagged: DataFrame) -> DataFrame:
    """Failing rows per rule; every rule appears, with 0 when nothing fails it."""
    agg = flagged.agg(
        *[F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in VALIDATION_RULES]
    )
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows"))
            for r in VALIDATION_RULES]
    return agg.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def _current(responses: DataFrame, fields: list[str]) -> DataFrame:
    """(id, v, n_responses): each business's version in the response fetched last.

    That is the response with the greatest fetched_at, then request_id; within
    it, the earliest position counts.  Retried responses share a request_id and
    are copies, so each (id, request_id) is reduced to one version first;
    n_responses is then a plain count.  Both steps are partial aggregations, so
    an id seen in millions of responses is reduced map-side.
    """
    occ = listing_fields(responses, ["id", *fields], keep=("request_id", "fetched_at"), position="position")
    version = F.struct("fetched_at", "request_id", (-F.col("position")).alias("neg_position"), *fields)
    per_response = occ.where(F.col("id").isNotNull()).select("id", "request_id", version.alias("v")).groupBy(
        "id", "request_id").agg(F.max("v").alias("v"))
    return per_response.groupBy("id").agg(F.max("v").alias("v"), F.count(F.lit(1)).cast("bigint").alias("n_responses"))


def listing_latest_by_id(responses: DataFrame) -> DataFrame:
    """One current record per business id."""
    fields = ["listing_name", "display_phone", "address1", "price", "rating", "review_count", "is_closed"]
    return _current(responses, fields).select(
        "id", F.col("v.listing_name").alias("name"), *[f"v.{f}" for f in fields[1:]], "v.fetched_at", "n_responses")


def listing_current(responses: DataFrame, fields: list[str]) -> DataFrame:
    """The id and the given listing fields of each business's current record."""
    return _current(responses, fields).select("id", *[f"v.{f}" for f in fields])
