"""Violation-code profiles, grade distributions, correlation and sketches.

Every profile is one grouped aggregation (partial aggregates map-side, one
shuffle by code).  Shares that need the grand total join a one-row total,
which is broadcast: its size is fixed at one row whatever the data.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.prepare import exclude_inspection_types, valid_violations
from inspectra.session import materialize


def code_grade_counts(valid: DataFrame) -> DataFrame:
    """n_a, n_b, n_c per violation code of valid rows, plus their sum and the score sum."""
    return valid.groupBy("violation_code").agg(
        F.count_if(F.col("grade") == "A").alias("n_a"),
        F.count_if(F.col("grade") == "B").alias("n_b"),
        F.count_if(F.col("grade") == "C").alias("n_c"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("score").cast("bigint")).alias("score_sum"),
    )


def code_profile(valid: DataFrame) -> DataFrame:
    """Mean score, implied grade, counts, conditional shares and modal grade per code."""
    counts = code_grade_counts(valid)
    mean = (F.col("score_sum") / F.col("n_rows")).cast("double")
    return counts.select(
        "violation_code",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        F.col("n_c").cast("bigint").alias("n_c"),
        mean.alias("mean_score"),
        C.score_to_grade(mean).alias("mean_grade"),
        (F.col("n_a") / F.col("n_rows")).alias("p_a"),
        (F.col("n_b") / F.col("n_rows")).alias("p_b"),
        (F.col("n_c") / F.col("n_rows")).alias("p_c"),
        C.argmax_grade("n_a", "n_b", "n_c").alias("modal_grade"),
    )


def code_mean_score(valid: DataFrame) -> DataFrame:
    return code_profile(valid).select("violation_code", "n_rows", "mean_score", "mean_grade")


def code_grade_conditional(valid: DataFrame) -> DataFrame:
    return code_profile(valid).select("violation_code", "p_a", "p_b", "p_c", "modal_grade")


def code_grade_joint_counts(valid: DataFrame) -> DataFrame:
    """Per code: n_a, n_b, n_c and the grand total N of valid rows.

    These integer counts are the joint weights before division, so that sums
    of weights can be compared exactly.
    """
    # Written first, one row per code, so that the total doesn't scan the rows again.
    counts = materialize(code_grade_counts(valid), "code-grade-counts")
    total = counts.agg(F.sum("n_rows").alias("n_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "violation_code", "n_a", "n_b", "n_c", "n_total"
    )


def code_grade_joint(valid: DataFrame) -> DataFrame:
    """Joint shares j_g = (rows of code and grade g) / N, with the modal grade."""
    jc = code_grade_joint_counts(valid)
    return jc.select(
        "violation_code",
        (F.col("n_a") / F.col("n_total")).alias("j_a"),
        (F.col("n_b") / F.col("n_total")).alias("j_b"),
        (F.col("n_c") / F.col("n_total")).alias("j_c"),
        C.argmax_grade("n_a", "n_b", "n_c").alias("modal_grade"),
    )


def code_cuisine_profile(inspections: DataFrame, vocab: DataFrame) -> DataFrame:
    """Grade counts and mean score per (violation code, cuisine) over valid rows.

    Only cuisines of the vocabulary count (exact match), each with its slot.
    The vocabulary join is keyed by the cuisine text; the planner broadcasts
    the vocabulary when its measured size is small.
    """
    rows = inspections.where(
        F.col("violation_code").isNotNull() & (F.col("violation_code") != "")
        & F.col("score").isNotNull() & (F.col("score") >= 0) & F.col("grade").isin(*C.GRADES)
    ).select("violation_code", "score", "grade", "cuisine_description")
    v = vocab.select(F.col("cuisine").alias("cuisine_description"), "slot")
    joined = rows.join(v, "cuisine_description")
    return joined.groupBy("violation_code", "cuisine_description", "slot").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("grade") == "A").alias("n_a"),
        F.count_if(F.col("grade") == "B").alias("n_b"),
        F.count_if(F.col("grade") == "C").alias("n_c"),
        F.avg("score").alias("mean_score"),
    )


def grade_distribution(inspections: DataFrame) -> DataFrame:
    """Rows and distinct establishments per grade value, null included."""
    return inspections.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("camis").alias("n_camis")
    )


def code_listing_profile(linked: DataFrame) -> DataFrame:
    """Mean rating, review count and price tier of the listings each code's citations linked to."""
    rows = linked.where(F.col("violation_code").isNotNull())
    return rows.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.col("review_count").cast("double")).alias("mean_review_count"),
        F.avg(F.when(F.col("price").isNotNull(), C.price_tier("price").cast("double"))).alias(
            "mean_price_tier"
        ),
    )


def code_rating_profile(linked: DataFrame) -> DataFrame:
    """Linked rows per violation code and listing rating; a missing rating has a row of its own."""
    return linked.where(F.col("violation_code").isNotNull()).groupBy("violation_code", "rating").agg(
        F.count(F.lit(1)).alias("n_rows"))


def code_category_profile(inspections: DataFrame, linked_food: DataFrame) -> DataFrame:
    """Of the establishments linked to each food category, the share cited for each code.

    ``linked_food`` is (camis, food), food being the category titles of a linked business.
    """
    has = materialize(linked_food.select("camis", F.explode("food").alias("category")).where(
        F.col("category").isNotNull()).distinct(), "establishment-categories")
    cited = inspections.select("camis", "violation_code").where(F.col("violation_code").isNotNull()).distinct()
    both = cited.join(has, "camis").groupBy("violation_code", "category").agg(F.count(F.lit(1)).alias("n_establishments"))
    totals = has.groupBy("category").agg(F.count(F.lit(1)).alias("category_establishments"))
    return both.join(totals, "category").select(
        "violation_code", "category", "n_establishments", "category_establishments",
        (F.col("n_establishments") / F.col("category_establishments")).alias("share"))


def violation_repeats(inspections: DataFrame) -> DataFrame:
    """Per code, the visits citing it that had a next visit, and those whose next visit cites it again.

    A visit is an establishment's inspections of one day.  Citations are
    reduced to distinct rows first, so the window holds the days of one
    establishment and no more.
    """
    day = C.parse_date("inspection_date")
    rows = exclude_inspection_types(inspections).where(day.isNotNull() & (F.col("inspection_date") != "01/01/1900"))
    cited = materialize(rows.select("camis", day.alias("day"), "violation_code").distinct(), "citations")
    visits = cited.select("camis", "day").distinct().withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("camis").orderBy("day"))).where(F.col("next_day").isNotNull())
    codes = cited.where(F.col("violation_code").isNotNull())
    again = codes.select("camis", F.col("day").alias("next_day"), "violation_code", F.lit(1).alias("again"))
    counts = codes.join(visits, ["camis", "day"]).join(again, ["camis", "next_day", "violation_code"], "left").groupBy(
        "violation_code").agg(F.count(F.lit(1)).alias("n_cited"), F.count("again").alias("n_repeated"))
    return counts.withColumn("repeat_share", F.col("n_repeated") / F.col("n_cited"))


CORRELATION_VARIABLES = ("rating", "price", "review_count", "score", "grade")


def correlation_inputs(linked: DataFrame, encoding: str = "base37") -> DataFrame:
    """The five correlation variables as numbers.

    'base37': price and grade through the base-37 text encoding, every null
    as 0 (so a missing grade equals A).  'ordinal': price tier and grade
    ordinal, on rows where all five values are present.
    """
    if encoding == "ordinal":
        complete = linked.dropna(subset=["rating", "price", "review_count", "score", "grade"])
        return complete.select(
            F.col("rating").cast("double").alias("rating"),
            C.price_tier("price").cast("double").alias("price"),
            F.col("review_count").cast("double").alias("review_count"),
            F.col("score").cast("double").alias("score"),
            C.grade_ordinal("grade").cast("double").alias("grade"),
        )
    if encoding != "base37":
        raise ValueError(f"unknown encoding {encoding!r}")
    return linked.select(
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        C.string_number("price").alias("price"),
        F.coalesce(F.col("review_count").cast("double"), F.lit(0.0)).alias("review_count"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        C.string_number("grade").alias("grade"),
    )


def correlation_matrix(values: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair, one aggregation pass.

    Uses sample covariance and variances; null when either variance is zero.
    The diagonal is exactly 1 for a non-constant variable.
    """
    aggs = []
    for v in variables:
        aggs.append(F.var_samp(v).alias(f"var__{v}"))
    for i, a in enumerate(variables):
        for b in variables[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov__{a}__{b}"))
    stats = values.agg(*aggs)
    rows = []
    for a in variables:
        for b in variables:
            va, vb = F.col(f"var__{a}"), F.col(f"var__{b}")
            ok = (va > 0) & (vb > 0)
            if a == b:
                corr = F.when(ok, F.lit(1.0))
            else:
                key = f"cov__{a}__{b}" if f"cov__{a}__{b}" in stats.columns else f"cov__{b}__{a}"
                corr = F.when(ok, F.col(key) / F.sqrt(va * vb))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 corr.cast("double").alias("corr")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_restaurants_per_code(inspections: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct establishments per violation code."""
    return inspections.where(F.col("violation_code").isNotNull()).groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("camis", rsd).cast("double").alias("approx_camis"),
    )


def approx_score_quantiles(inspections: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rows and approximate median and 90th percentile of scores per grade A, B, C.

    The rank error of ``percentile_approx`` is at most n / accuracy.
    """
    rows = inspections.where(F.col("grade").isin(*C.GRADES) & F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return rows.groupBy("grade").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "grade", "n_rows", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


__all__ = [
    "valid_violations", "code_grade_counts", "code_profile", "code_mean_score",
    "code_grade_conditional", "code_grade_joint_counts", "code_grade_joint",
    "grade_distribution", "code_listing_profile", "correlation_inputs", "correlation_matrix",
    "approx_restaurants_per_code", "approx_score_quantiles",
]
