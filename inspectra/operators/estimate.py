"""Estimating grades from violation codes with joint code-and-grade weights.

A code's weight for grade g is (valid rows with that code and grade) / N.  An
estimate sums the weights of all codes of a restaurant, repeats counted, and
takes the largest sum (ties to A, then B).  Sums are built from the integer
counts and divided last, so float rounding can never decide a tie.

Code lists are handled in their compact (key, code, n) form: the weights
table joins per distinct code of each key and the products are summed per
key, so a restaurant with a huge code list costs one row per distinct code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import columns as C

_WEIGHT_COLS = ("n_a", "n_b", "n_c")


def _weights_for_join(joint_counts: DataFrame) -> DataFrame:
    return joint_counts.select(
        F.col("violation_code").alias("_wcode"), *[F.col(c).alias(f"_{c}") for c in _WEIGHT_COLS]
    )


def _total(joint_counts: DataFrame) -> DataFrame:
    # One row (the grand total), so broadcasting it is always safe.  When no
    # row is valid the weights are empty and the total is null.
    return joint_counts.agg(F.max("n_total").alias("_n_total"))


def estimate_from_code_counts(code_counts: DataFrame, joint_counts: DataFrame,
                              keys: list[str]) -> DataFrame:
    """Per key: integer sums c_a, c_b, c_c, weights s_a, s_b, s_c and estimated_grade.

    ``code_counts`` has ``keys``, violation_code and n (the code's repeats).
    Codes without weights (unknown, empty or null) add 0; a key whose codes
    all lack weights is estimated A.
    """
    w = _weights_for_join(joint_counts)
    joined = code_counts.join(w, code_counts["violation_code"] == w["_wcode"], "left")
    sums = joined.groupBy(*keys).agg(
        *[
            F.sum(F.coalesce(F.col("n") * F.col(f"_{c}"), F.lit(0))).cast("bigint").alias(f"c_{c[-1]}")
            for c in _WEIGHT_COLS
        ]
    )
    total = _total(joint_counts)
    out = sums.crossJoin(F.broadcast(total))
    n = F.col("_n_total").cast("double")
    return out.select(
        *keys,
        "c_a", "c_b", "c_c",
        F.coalesce(F.col("c_a") / n, F.lit(0.0)).alias("s_a"),
        F.coalesce(F.col("c_b") / n, F.lit(0.0)).alias("s_b"),
        F.coalesce(F.col("c_c") / n, F.lit(0.0)).alias("s_c"),
        C.argmax_grade("c_a", "c_b", "c_c").alias("estimated_grade"),
    )


def scorable_restaurants(restaurants: DataFrame) -> DataFrame:
    """Restaurants whose packed code list is not ''.

    A single blank code is dropped; two blank codes pack to '|' and are kept.
    """
    return restaurants.where(C.pack_codes("violation_codes") != "").select(
        "phone", "name", "grade", "violation_codes"
    )


def restaurant_grade_estimates(scorable: DataFrame, joint_counts: DataFrame, code_counts: DataFrame) -> DataFrame:
    """Estimate and recorded grade for every scorable restaurant.

    ``scorable`` has (phone, name, grade), ``code_counts`` (phone, violation_code, n).
    """
    est = estimate_from_code_counts(code_counts, joint_counts, ["phone"])
    r = scorable.select("phone", "name", "grade")
    joined = r.join(est, "phone", "left")
    correct = F.when(F.col("grade").isin(*C.GRADES), F.col("grade") == F.col("estimated_grade"))
    return joined.select(
        "phone", "name", "grade",
        F.coalesce(F.col("estimated_grade"), F.lit("A")).alias("estimated_grade"),
        F.coalesce(F.col("s_a"), F.lit(0.0)).alias("s_a"),
        F.coalesce(F.col("s_b"), F.lit(0.0)).alias("s_b"),
        F.coalesce(F.col("s_c"), F.lit(0.0)).alias("s_c"),
        correct.alias("correct"),
    )


def estimate_error(estimates: DataFrame) -> DataFrame:
    """One row: scored (grade A, B or C), wrong, and error_rate = wrong / scored."""
    scored = F.col("grade").isin(*C.GRADES)
    agg = estimates.agg(
        F.count_if(scored).cast("bigint").alias("scored"),
        F.count_if(scored & (F.col("grade") != F.col("estimated_grade"))).cast("bigint").alias("wrong"),
    )
    return agg.select(
        "scored", "wrong",
        F.when(F.col("scored") > 0, F.col("wrong") / F.col("scored")).cast("double").alias("error_rate"),
    )


def code_weight_lookup(code_counts: DataFrame, joint_counts: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Weights of every code of every restaurant, by 0-based place in its sorted list.

    ``code_counts`` has (phone, violation_code, n).  A running sum over a
    restaurant's distinct codes gives the places of each.  Codes get their
    weights first and are then written out in chunks, so repeats are never
    moved between tasks and a long list is never held as one array.
    """
    before = Window.partitionBy("phone").orderBy("violation_code").rowsBetween(Window.unboundedPreceding, -1)
    first = code_counts.withColumn("_first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    w = _weights_for_join(joint_counts)
    weighted = first.join(w, first["violation_code"] == w["_wcode"], "left").crossJoin(F.broadcast(_total(joint_counts)))
    end = F.col("_first") + F.col("n") - 1
    chunks = weighted.withColumn("_at", F.explode(F.sequence("_first", end, F.lit(chunk).cast("long"))))
    joined = chunks.withColumn("position", F.explode(F.sequence("_at", F.least(end, F.col("_at") + chunk - 1))))
    n = F.col("_n_total").cast("double")
    return joined.select(
        "phone",
        F.col("position").cast("int").alias("position"),
        "violation_code",
        *[F.coalesce(F.col(f"_{c}") / n, F.lit(0.0)).alias(f"w_{c[-1]}") for c in _WEIGHT_COLS],
    )


def code_grade_table(inspections: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, violation_code): its rows n, its valid rows of each grade, and its greatest grade.

    Written once, this small table serves for the weights, the totals and the
    sums alike, so the inspections are read a single time.
    """
    valid = (F.col("violation_code") != "") & (F.col("score") >= 0)
    return inspections.groupBy(*keys, "violation_code").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(valid, one).otherwise(0)).alias(c) for one, c in zip(C.grade_indicator("grade"), _WEIGHT_COLS)],
        F.max("grade").alias("grade"),
    )


def joint_counts_of(table: DataFrame) -> DataFrame:
    """The valid rows per code and grade, and their total, from a :func:`code_grade_table`."""
    counts = table.groupBy("violation_code").agg(*[F.sum(c).alias(c) for c in _WEIGHT_COLS]).where(
        F.col("n_a") + F.col("n_b") + F.col("n_c") > 0)
    total = counts.agg(F.sum(F.col("n_a") + F.col("n_b") + F.col("n_c")).alias("n_total"))
    return counts.crossJoin(F.broadcast(total))


def estimate_establishments(table: DataFrame) -> DataFrame:
    """Estimated grade per camis with at least one non-null violation code, from a table keyed by camis."""
    codes = table.where(F.col("violation_code").isNotNull()).select("camis", "violation_code", "n")
    return estimate_from_code_counts(codes, joint_counts_of(table), ["camis"]).select(
        "camis", "s_a", "s_b", "s_c", "estimated_grade"
    )


INSPECTION_KEYS = ["camis", "inspection_date", "inspection_type"]


def harsh_grade_flags(table: DataFrame) -> DataFrame:
    """Inspections graded B or C whose codes' weights point to A, from a table keyed by inspection.

    An inspection is the rows sharing (camis, inspection_date, inspection_type);
    its grade is the greatest non-null grade among them.
    """
    k = INSPECTION_KEYS
    grade = table.groupBy(*k).agg(F.max("grade").alias("grade"))
    graded = grade.where(F.col("grade").isin("B", "C"))
    codes = table.where(F.col("violation_code").isNotNull()).select(*k, "violation_code", "n")
    est = estimate_from_code_counts(codes, joint_counts_of(table), k)
    out = graded.join(est, [graded[c].eqNullSafe(est[c]) for c in k], "left").select(
        *[graded[c] for c in k], "grade",
        F.coalesce(est["c_a"], F.lit(0)).alias("c_a"), F.coalesce(est["c_b"], F.lit(0)).alias("c_b"),
        F.coalesce(est["c_c"], F.lit(0)).alias("c_c"),
        F.coalesce(est["s_a"], F.lit(0.0)).alias("s_a"), F.coalesce(est["s_b"], F.lit(0.0)).alias("s_b"),
        F.coalesce(est["s_c"], F.lit(0.0)).alias("s_c"),
    )
    return out.where(C.argmax_grade("c_a", "c_b", "c_c") == "A").select(
        *k, "grade", "s_a", "s_b", "s_c"
    )
