"""Which establishments are likely to score worse than an A at their next visit."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.visits import dated_rows
from inspectra.session import materialize

HISTORY = ["bad_share", "mean_score", "last_score", "last_bad", "visits_log", "scored_log"]


def visit_histories(inspections: DataFrame) -> DataFrame:
    """One row per visit, and one with a null ``day`` for each establishment's next visit, with what earlier visits tell.

    A visit is an establishment's inspections of one day; its score is the
    greatest of at least 0, and it is ``bad`` if that implies a B or C.
    ``last_scored`` marks the establishment's latest visit that has a score.
    """
    visits = dated_rows(inspections).groupBy("camis", "day").agg(F.max(F.when(F.col("score") >= 0, F.col("score"))).alias("score"))
    visits = visits.withColumn("bad", (C.score_to_grade("score") != "A").cast("double"))
    coming = visits.select("camis").distinct()
    rows = visits.unionByName(coming, allowMissingColumns=True)
    own = Window.partitionBy("camis")
    earlier = own.orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    n_scored, n_visits = F.count("score").over(earlier), F.count("day").over(earlier)
    known = lambda value: F.coalesce(value, F.lit(0)).cast("double")
    return rows.select(
        "camis", "day", "bad", n_visits.alias("n_visits"),
        (F.col("day") == F.max(F.when(F.col("score").isNotNull(), F.col("day"))).over(own)).alias("last_scored"),
        ((known(F.sum("bad").over(earlier)) + 1) / (n_scored + 2)).alias("bad_share"),
        known(F.avg("score").over(earlier)).alias("mean_score"), known(F.last("score", True).over(earlier)).alias("last_score"),
        known(F.last("bad", True).over(earlier)).alias("last_bad"), F.log1p(n_visits).alias("visits_log"), F.log1p(n_scored).alias("scored_log"))


def ranked(rows: DataFrame, name: str, value: str, key: str) -> DataFrame:
    """Add the place of each row by descending value, then ascending unique key, from 1; every task ranks its own range."""
    order = [F.desc(value), F.asc(key)]
    parts = materialize(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parts.withColumn("_place", place).join(before, "_part").withColumn(name, F.col("_before") + F.col("_place")).drop(
        "_part", "_before", "_place")


def next_visit_risk(inspections: DataFrame) -> DataFrame:
    """(camis, n_visits, risk, risk_rank, auc): the chance that each establishment's next visit is bad, the highest first.

    A logistic model learns from all scored visits that have an earlier one,
    but for each establishment's last.  On those last visits ``auc`` measures
    it: the chance that a bad one got a higher risk than a good one, equal
    risks counting half; null if all are alike.  With nothing to learn from,
    the risk is the smoothed share of bad visits.
    """
    rows = materialize(VectorAssembler(inputCols=HISTORY, outputCol="features").transform(visit_histories(inspections)), "visit-histories")
    judged = rows.where(F.col("bad").isNotNull() & (F.col("n_visits") > 0))
    seen = judged.where(~F.col("last_scored"))
    if seen.isEmpty():
        scored = rows.withColumn("risk", F.col("bad_share"))
    else:
        model = LogisticRegression(labelCol="bad", regParam=0.001).fit(seen)
        scored = model.transform(rows).withColumn("risk", vector_to_array("probability")[1])
    last = scored.where(F.col("last_scored") & F.col("bad").isNotNull() & (F.col("n_visits") > 0)).select("risk", "bad")
    auc = None
    if last.select("bad").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="bad", numBins=0).evaluate(last)
    coming = scored.where(F.col("day").isNull()).select("camis", "n_visits", "risk")
    return ranked(coming, "risk_rank", "risk", "camis").withColumn("auc", F.lit(auc).cast("double"))
