"""Listing ratings against inspection history.

Each listing gets features summarising the inspections of the establishments
it links to (through the same address, phone and name rule as the linked
rows): shares of A, B and C grades among graded rows, mean score, share of
critical citations, the latest grade's ordinal and the number of inspection
rows.  Establishment statistics are grouped per camis first and then per
listing, so a listing linked to a busy establishment costs one row per link.

A regression on those features predicts the rating; listings whose rating is
far from the prediction (by the z-score of the residual) are flagged as
ratings that look inflated or deflated given the inspection record.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.prepare import wanted_type

HISTORY_FEATURES = ("share_a", "share_b", "share_c", "mean_score", "critical_share",
                    "latest_grade", "n_rows")


def establishment_history(inspections: DataFrame) -> DataFrame:
    """Per camis: graded-row grade shares, mean score, critical share, latest grade, rows."""
    d = C.parse_date("inspection_date")
    graded = F.col("grade").isin(*C.GRADES)
    per = inspections.groupBy("camis").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(graded).alias("_graded"),
        F.count_if(F.col("grade") == "A").alias("_a"),
        F.count_if(F.col("grade") == "B").alias("_b"),
        F.count_if(F.col("grade") == "C").alias("_c"),
        F.sum(F.when(F.col("score") >= 0, F.col("score"))).alias("_score_sum"),
        F.count_if(F.col("score") >= 0).alias("_scored"),
        F.avg(F.when(F.col("critical_flag") == "Critical", 1.0).otherwise(0.0)).alias("critical_share"),
        F.max(F.when(graded, F.struct(d.alias("d"), F.col("grade").alias("g")))).alias("_latest"),
    )
    share = lambda c: F.when(F.col("_graded") > 0, F.col(c) / F.col("_graded"))
    return per.select(
        "camis", "n_rows", "_graded", "_a", "_b", "_c", share("_a").alias("share_a"),
        share("_b").alias("share_b"), share("_c").alias("share_c"), "_score_sum", "_scored", "critical_share",
        F.when(F.col("_latest").isNotNull(), F.struct(F.col("_latest.d").alias("day"), C.grade_ordinal(
            F.col("_latest.g")).cast("double").alias("grade"))).alias("latest"),
    )


def listing_history(edges: DataFrame, history: DataFrame, listings: DataFrame) -> DataFrame:
    """Per linked listing id: its current rating and the pooled history of its establishments.

    ``edges`` is (camis, id); ``listings`` has id and rating (one current
    record per id).  Counts are summed over the linked establishments before
    shares are taken, so an establishment weighs by its rows, and in the mean score by its scored rows.
    """
    joined = edges.join(history, "camis")
    pooled = joined.groupBy("id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("_graded").alias("_graded"),
        F.sum("_a").alias("_a"), F.sum("_b").alias("_b"), F.sum("_c").alias("_c"),
        F.try_divide(F.sum("_score_sum"), F.sum("_scored")).alias("mean_score"),
        (F.sum(F.col("critical_share") * F.col("n_rows")) / F.sum("n_rows")).alias("critical_share"),
        F.max("latest")["grade"].alias("latest_grade"),
        F.count(F.lit(1)).alias("n_establishments"),
    )
    # Without scores a listing gets the mean of the others: zero would be the best score there is.
    pooled = pooled.crossJoin(F.broadcast(pooled.agg(F.avg("mean_score").alias("_usual_score"))))
    share = lambda c: F.coalesce(F.when(F.col("_graded") > 0, F.col(c) / F.col("_graded")), F.lit(0.0))
    feats = pooled.select(
        "id", "n_establishments",
        share("_a").alias("share_a"), share("_b").alias("share_b"), share("_c").alias("share_c"),
        F.coalesce("mean_score", "_usual_score", F.lit(0.0)).alias("mean_score"),
        F.coalesce("critical_share", F.lit(0.0)).alias("critical_share"),
        F.coalesce("latest_grade", F.lit(0.0)).alias("latest_grade"),
        F.col("n_rows").cast("double").alias("n_rows"),
    )
    return feats.join(listings.select("id", "rating").where(F.col("rating").isNotNull()), "id")


def listing_visits(edges: DataFrame, inspections: DataFrame, listings: DataFrame) -> DataFrame:
    """Per linked listing id, the pooled visits of its establishments: counts, mean score, grades, latest grade.

    A visit is an establishment's inspections of one date text, without
    reopening and non-operational ones; its score and grade are the greatest.
    Visits are summed per establishment before they meet the links.
    """
    day, wanted = C.parse_date("inspection_date"), wanted_type()
    visits = inspections.where(~F.col("inspection_date").eqNullSafe("01/01/1900")).groupBy("camis", "inspection_date").agg(
        F.max(F.when(wanted & (F.col("score") >= 0), F.col("score"))).alias("score"),
        F.max("grade").alias("grade"), F.max(wanted).alias("wanted")).where("wanted")
    graded = F.when(day.isNotNull() & F.col("grade").isin(*C.GRADES), F.struct(day.alias("day"), "grade"))
    per_camis = visits.groupBy("camis").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count("score").alias("n_scored"), F.sum("score").alias("score_sum"),
        *[F.count_if(F.col("grade") == g).alias(f"n_{g.lower()}") for g in C.GRADES], F.max(graded).alias("latest"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    pooled = edges.join(per_camis, "camis", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_establishments"), total("n_visits"), total("n_scored"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("mean_score"),
        total("n_a"), total("n_b"), total("n_c"), F.max("latest").alias("latest"))
    return pooled.join(listings.select("id", "rating"), "id").select(
        "id", "rating", "n_establishments", "n_visits", "n_scored", "mean_score", "n_a", "n_b", "n_c",
        F.col("latest.day").alias("latest_date"), F.col("latest.grade").alias("latest_grade"))


def predict_ratings(rows: DataFrame, seed: int = 42, weights=(0.7, 0.3), num_trees: int = 20):
    """Fit a forest regressor on a seeded split; returns (predictions, metrics).

    predictions: id, rating, predicted_rating, split for every listing.
    metrics: one row with the held-out RMSE of the model and of always
    predicting the training mean.
    """
    assembler = VectorAssembler(inputCols=list(HISTORY_FEATURES), outputCol="features")
    data = assembler.transform(rows).withColumn(
        "split", F.when(F.pmod(F.xxhash64(F.lit(str(seed)), "id"), F.lit(1 << 30)) / float(1 << 30) < weights[0], F.lit("train")).otherwise(F.lit("test"))
    )
    train = data.where(F.col("split") == "train")
    model = RandomForestRegressor(labelCol="rating", featuresCol="features", numTrees=num_trees,
                                  seed=seed).fit(train)
    scored = model.transform(data).select(
        "id", "rating", F.col("prediction").alias("predicted_rating"), "split"
    )
    test = scored.where(F.col("split") == "test")
    mean = train.agg(F.avg("rating").alias("_mean"))
    metrics = test.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - F.col("_mean")) ** 2)).alias("baseline_rmse"),
    )
    return scored, metrics


def rating_bias(rows: DataFrame, z_threshold: float = 2.0) -> DataFrame:
    """Listings whose rating sits more than ``z_threshold`` residual deviations
    from what their inspection history predicts (linear fit on all listings)."""
    assembler = VectorAssembler(inputCols=list(HISTORY_FEATURES), outputCol="features")
    data = assembler.transform(rows)
    model = LinearRegression(labelCol="rating", featuresCol="features", regParam=0.01).fit(data)
    scored = model.transform(data).withColumn("residual", F.col("rating") - F.col("prediction"))
    spread = scored.agg(F.stddev_samp("residual").alias("_sd"))
    z = F.when(F.col("_sd") > 0, F.col("residual") / F.col("_sd"))
    out = scored.crossJoin(F.broadcast(spread)).select(
        "id", "rating", F.col("prediction").alias("expected_rating"), "residual", z.alias("z_score"),
        "share_a", "share_c", "mean_score",
    )
    return out.where(F.abs(F.col("z_score")) > z_threshold).withColumn(
        "bias", F.when(F.col("residual") > 0, F.lit("inflated")).otherwise(F.lit("deflated"))
    )
