"""Normalising inspection rows and flattening listing responses; row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import columns as C

# Inspection types to exclude, as case-sensitive substrings: reopenings and
# non-operational (pre-permit) visits.
EXCLUDED_TYPE_PATTERNS = ("reopen", "Non-operational")

NORMALIZED_COLUMNS = [
    "name", "boro", "address", "zipcode", "phone", "cuisine_description", "inspection_date",
    "action", "critical_flag", "score", "grade", "inspection_type", "violation_code",
    "violation_description",
]

FLAT_LISTING_COLUMNS = [
    "food", "latitude", "longitude", "display_phone", "distance", "id", "is_closed",
    "listing_name", "price", "rating", "review_count", "address1", "city", "country", "state",
    "zip_code",
]


def normalize_inspections(inspections: DataFrame) -> DataFrame:
    """The fourteen columns linking uses: title-cased name and a built address."""
    return inspections.select(
        C.title_case("dba").alias("name"),
        "boro",
        C.build_address("building", "street").alias("address"),
        "zipcode", "phone", "cuisine_description", "inspection_date", "action", "critical_flag",
        "score", "grade", "inspection_type", "violation_code", "violation_description",
    )


# Each listing field as an array over a response's businesses.  Reading a
# field through these arrays lets the Parquet scan read only the nested
# fields a job uses (exploding whole business structs would read them all).
LISTING_FIELD_ARRAYS = {
    "food": lambda: F.transform(F.col("businesses.categories"), lambda c: c["title"]),
    "latitude": lambda: F.col("businesses.coordinates.latitude"),
    "longitude": lambda: F.col("businesses.coordinates.longitude"),
    "display_phone": lambda: F.col("businesses.display_phone"),
    "distance": lambda: F.col("businesses.distance"),
    "id": lambda: F.col("businesses.id"),
    "is_closed": lambda: F.col("businesses.is_closed"),
    "listing_name": lambda: F.col("businesses.name"),
    "price": lambda: F.col("businesses.price"),
    "rating": lambda: F.col("businesses.rating"),
    "review_count": lambda: F.col("businesses.review_count"),
    "address1": lambda: F.col("businesses.location.address1"),
    "city": lambda: F.col("businesses.location.city"),
    "country": lambda: F.col("businesses.location.country"),
    "state": lambda: F.col("businesses.location.state"),
    "zip_code": lambda: F.col("businesses.location.zip_code"),
}


def listing_fields(responses: DataFrame, fields=None, keep=(), position: str | None = None) -> DataFrame:
    """One row per business of every response with the chosen listing ``fields``.

    ``keep`` names response columns to carry; ``position`` names a column for
    the business's 0-based place in the response.  Null or empty
    ``businesses`` arrays give no rows; nothing is deduplicated.
    """
    fields = list(fields or FLAT_LISTING_COLUMNS)
    zipped = F.arrays_zip(*[LISTING_FIELD_ARRAYS[f]().alias(f) for f in fields])
    if position:
        exploded = responses.select(*keep, F.posexplode(zipped).alias(position, "_b"))
        head = [*keep, F.col(position).cast("int").alias(position)]
    else:
        exploded = responses.select(*keep, F.explode(zipped).alias("_b"))
        head = list(keep)
    return exploded.select(*head, *[F.col("_b")[f].alias(f) for f in fields])


def explode_listings(responses: DataFrame) -> DataFrame:
    """One row per returned business, with its response and 0-based rank."""
    rows = listing_fields(responses, ["id", "listing_name", "distance"],
                          keep=("request_id", "fetched_at"), position="position")
    return rows.select(
        "request_id", "fetched_at", "position", F.col("id").alias("business_id"),
        F.col("listing_name").alias("business_name"), "distance",
    )


def listing_occurrences(responses: DataFrame, fields=None) -> DataFrame:
    """Every business of every response, flattened to listing fields (all sixteen by default)."""
    return listing_fields(responses, fields)


def flat_listings(responses: DataFrame) -> DataFrame:
    """Distinct flattened listing records; a business seen at two distances gives two rows."""
    return listing_occurrences(responses).distinct()


def scrub_delimiters(df: DataFrame) -> DataFrame:
    """Every field as text safe for unquoted comma-delimited output:
    null becomes '' and ',' becomes '/'."""
    return df.select(
        *[F.translate(F.coalesce(F.col(c).cast("string"), F.lit("")), ",", "/").alias(c)
          for c in df.columns]
    )


def filter_graded(df: DataFrame, grade: str = "grade") -> DataFrame:
    """Rows whose grade is neither null nor blank (empty or white space only)."""
    g = F.col(grade)
    return df.where(g.isNotNull() & ~g.rlike(r"^\s*$"))


def wanted_type(patterns=EXCLUDED_TYPE_PATTERNS, column: str = "inspection_type", ignore_case: bool = False) -> Column:
    """Whether the inspection type contains none of the patterns; true for a null type."""
    t = F.coalesce(F.col(column), F.lit(""))
    if ignore_case:
        t = F.lower(t)
    keep = F.lit(True)
    for p in patterns:
        keep = keep & ~t.contains(p.lower() if ignore_case else p)
    return keep


def exclude_inspection_types(df: DataFrame, patterns=EXCLUDED_TYPE_PATTERNS,
                             column: str = "inspection_type", ignore_case: bool = False) -> DataFrame:
    """Drop rows whose inspection type contains any pattern; a null type is kept."""
    return df.where(wanted_type(patterns, column, ignore_case))


def filter_class(df: DataFrame, grade: str, column: str = "grade") -> DataFrame:
    """The rows of one grade."""
    return df.where(F.col(column) == grade)


def drop_incomplete(df: DataFrame, columns=("price", "score")) -> DataFrame:
    """Drop rows where any of ``columns`` is null (an empty string is kept)."""
    return df.dropna(subset=list(columns))


def valid_violations(df: DataFrame) -> DataFrame:
    """Rows with a non-empty code, a score of at least 0 and grade exactly A, B or C."""
    return df.where(
        F.col("violation_code").isNotNull()
        & (F.col("violation_code") != "")
        & F.col("score").isNotNull()
        & (F.col("score") >= 0)
        & F.col("grade").isin(*C.GRADES)
    ).select("violation_code", "score", "grade")


def recover_grades(df: DataFrame, keys: list[str], grade: str = "grade",
                   out: str | None = None) -> DataFrame:
    """Give every row the greatest non-null grade of its key group (null if none).

    It overwrites as well as fills.  Keys compare null-safely.  A group is one
    inspection, so a window over it sorts few rows; it shuffles the rows once, and
    not at all if they are already spread by some of the keys.
    """
    return df.withColumn(out or grade, F.max(grade).over(Window.partitionBy(*keys)))


def late_records(df: DataFrame, max_lag_days: int = 90) -> DataFrame:
    """Add lag_days (inspection date to the day the row was loaded) and is_late.

    Rows whose date does not parse, or is the not-yet-inspected 01/01/1900,
    get a null lag and are not late.
    """
    d = C.parse_date("inspection_date")
    lag = F.when(d.isNotNull() & (F.col("inspection_date") != "01/01/1900"),
                 F.datediff(F.to_date("record_date"), d))
    return df.withColumn("lag_days", lag.cast("int")).withColumn(
        "is_late", F.coalesce(F.col("lag_days") > max_lag_days, F.lit(False))
    )


__all__ = [
    "normalize_inspections", "listing_fields", "explode_listings", "listing_occurrences", "flat_listings",
    "scrub_delimiters", "filter_graded", "exclude_inspection_types", "filter_class", "drop_incomplete",
    "valid_violations", "recover_grades", "late_records",
]
