"""Analyses of visits: an establishment's inspections of one day."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.prepare import exclude_inspection_types
from inspectra.session import materialize

NOT_YET_INSPECTED = "01/01/1900"


def dated_rows(inspections: DataFrame) -> DataFrame:
    """Rows of real inspections with their ``day``; dates that don't parse are left out."""
    day = C.parse_date("inspection_date")
    return exclude_inspection_types(inspections).where(day.isNotNull() & (F.col("inspection_date") != NOT_YET_INSPECTED)).withColumn("day", day)


def time_to_losing_a(inspections: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per cuisine, of how many establishments keep their A grade for how many days.

    An establishment enters on its first day graded A and leaves on the next
    day graded B or C.  One that never does counts as at risk until its last
    graded day.
    """
    graded = dated_rows(inspections).where(F.col("grade").isin(*C.GRADES)).groupBy("camis", "day").agg(F.max("grade").alias("grade"))
    own = Window.partitionBy("camis")
    since = graded.withColumn("entered", F.min(F.when(F.col("grade") == "A", F.col("day"))).over(own)).where("day >= entered")
    spells = since.groupBy("camis", "entered").agg(F.min(F.when(F.col("grade") != "A", F.col("day"))).alias("lost"), F.max("day").alias("last"))
    cuisine = inspections.groupBy("camis").agg(F.max("cuisine_description").alias("cuisine_description"))
    days = spells.join(cuisine, "camis").groupBy("cuisine_description", F.datediff(F.coalesce("lost", "last"), "entered").alias("day")).agg(
        F.count("lost").alias("n_lost"), F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("cuisine_description").orderBy(F.col("day").desc())
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(later)).where("n_lost > 0")
    until = Window.partitionBy("cuisine_description").orderBy("day")
    return at_risk.select("cuisine_description", "day", "n_at_risk", "n_lost",
                          F.product(1 - F.col("n_lost") / F.col("n_at_risk")).over(until).alias("survival"))


def violation_rules(inspections: DataFrame, min_percent: float = 0.5) -> DataFrame:
    """Codes cited together, and the grades that go with them, as rules with their support, confidence and lift.

    A rule leads from a set of codes to one more code or to a grade; every rule
    that holds in at least ``min_percent`` of the visits is listed.  Frequent
    sets are found by parallel pattern growth, each task with the visits that
    its own items need.
    """
    rows = dated_rows(inspections)
    # Codes carry a prefix, so that no code is taken for a grade.
    visits = rows.groupBy("camis", "day").agg(
        F.collect_set(F.concat(F.lit("c"), "violation_code")).alias("codes"),
        F.max(F.when(F.col("grade").isin(*C.GRADES), F.concat(F.lit("g"), "grade"))).alias("grade")).where(F.size("codes") > 0)
    baskets = materialize(visits.select(F.array_compact(F.concat("codes", F.array("grade"))).alias("items")), "visits")
    n = baskets.count()
    if n == 0:  # the miner takes no empty table
        sets = baskets.select("items", F.lit(0).cast("long").alias("freq"))
    else:
        sets = FPGrowth(itemsCol="items", minSupport=min_percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = materialize(sets.select(F.sort_array("items").alias("items"), "freq").where(F.col("freq") * 100 >= min_percent * n), "frequent-codes")
    one = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("n_consequent"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_both"), F.explode("items").alias("item")).withColumn(
        "others", F.array_remove("items", F.col("item"))).where(~F.exists("others", lambda x: x.startswith("g")))
    found = rules.join(sets.select(F.col("items").alias("others"), F.col("freq").alias("n_antecedent")), "others").join(one, "item")
    confidence = F.col("n_both") / F.col("n_antecedent")
    return found.select(
        F.transform("others", lambda x: F.substr(x, F.lit(2))).alias("antecedent"),
        F.when(F.col("item").startswith("g"), "grade").otherwise("code").alias("kind"), F.substr("item", F.lit(2)).alias("consequent"),
        "n_both", "n_antecedent", "n_consequent", (F.col("n_both") / n).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / n)).alias("lift"))


def daily_code_summaries(inspections: DataFrame) -> DataFrame:
    """One small row per violation code and day, from which any period can be put together.

    It holds the number of rows and sketches of the establishments and of the
    scores.  Sketches merge, so a period needs no second look at its rows.
    """
    day = C.parse_date("inspection_date")
    rows = inspections.where(F.col("violation_code").isNotNull() & day.isNotNull() & (F.col("inspection_date") != NOT_YET_INSPECTED))
    return rows.groupBy("violation_code", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("camis", 12).alias("establishments"),
        F.kll_sketch_agg_bigint(F.when(F.col("score") >= 0, F.col("score")).cast("bigint")).alias("scores"))


def code_periods(summaries: DataFrame) -> DataFrame:
    """Rows, approximate establishments and median score per code for every year, every quarter and all time."""
    year = F.year("day").cast("string")
    periods = F.array(year, F.concat(year, F.lit("-Q"), F.quarter("day").cast("string")), F.lit("all"))
    merged = summaries.withColumn("period", F.explode(periods)).groupBy("violation_code", "period").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("establishments")).cast("double").alias("approx_camis"),
        F.kll_merge_agg_bigint("scores").alias("scores"))
    median = F.when(F.kll_sketch_get_n_bigint("scores") > 0, F.kll_sketch_get_quantile_bigint("scores", F.lit(0.5)))
    return merged.select("violation_code", "period", "n_rows", "approx_camis", median.cast("int").alias("median_score"))
