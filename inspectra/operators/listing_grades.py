"""Grades learnt from listing data alone, for businesses that no inspection links to.

The examples are linked listings with their latest grade.  Grades weigh alike in
training, however rare.  About 30 % of the examples, by a hash of the id, are
held out to measure the suggestions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import columns as C

#: Fields of a business's current record that its features come from.
FIELDS = ["rating", "price", "review_count", "latitude", "longitude"]
FEATURES = ["rating", "price_tier", "review_count", "latitude", "longitude"]


def with_features(listings: DataFrame) -> DataFrame:
    """(id, features) of current listing records; a missing value counts as 0."""
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    values = listings.select("id", *[number(C.price_tier("price") if f == "price_tier" else F.col(f)).alias(f) for f in FEATURES])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(values).select("id", "features")


def learn_listing_grades(examples: DataFrame, seed: int = 42) -> tuple[RandomForestClassificationModel | None, DataFrame]:
    """A forest fitted on (id, features, grade) rows, and its balanced accuracy on held-out ones, in one row.

    Without training examples there is no model and the accuracy is null.
    """
    label = F.array_position(F.array(*map(F.lit, C.GRADES)), F.col("grade")).cast("double") - 1
    rows = examples.where(F.col("grade").isin(*C.GRADES)).withColumn("label", label).withColumn(
        "held_out", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(10)) < 3)
    train = rows.where("NOT held_out")
    sizes = train.groupBy("label").agg((1 / F.count(F.lit(1))).alias("weight"))  # a row per grade
    scale = sizes.agg(F.count(F.lit(1)).alias("classes")).crossJoin(F.broadcast(train.agg(F.count(F.lit(1)).alias("total"))))
    weights = sizes.crossJoin(F.broadcast(scale)).select("label", (F.col("weight") * F.col("total") / F.col("classes")).alias("weight"))
    if train.isEmpty():
        return None, examples.sparkSession.range(1).select(F.lit(None).cast("double").alias("balanced_accuracy"))
    model = RandomForestClassifier(weightCol="weight", numTrees=50, maxDepth=6, seed=seed).fit(train.join(F.broadcast(weights), "label"))
    tested = suggested(model, rows.where("held_out")).groupBy("grade").agg(F.avg((F.col("suggested_grade") == F.col("grade")).cast("int")).alias("share"))
    return model, tested.agg(F.avg("share").alias("balanced_accuracy"))


def suggested(model: RandomForestClassificationModel | None, rows: DataFrame) -> DataFrame:
    """Add the chance of each grade and the likeliest one; ties go to A, then B.  Without a model all are alike."""
    names = [f"p_{g.lower()}" for g in C.GRADES]
    if model is None:
        scored = rows.select("*", *[F.lit(1 / len(names)).alias(p) for p in names])
    else:  # a grade that no example had is missing at the end of the vector
        found = model.transform(rows).withColumn("_p", vector_to_array("probability"))
        scored = found.select(*rows.columns, *[F.coalesce(F.get("_p", F.lit(i)), F.lit(0.0)).alias(p) for i, p in enumerate(names)])
    return scored.withColumn("suggested_grade", C.argmax_grade(*names))
