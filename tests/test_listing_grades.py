"""Grade suggestions from listing data.  The listings are made up for the test."""

import random

from pyspark.sql import functions as F

from inspectra.operators import listing_grades


def test_rare_grades_are_learnt_and_null_features_get_a_grade(spark):
    draw = random.Random(2)
    rows = [(f"b{i}", {"A": 4.5, "B": 3.0, "C": 1.5}[g] if draw.random() < 0.9 else None, "$", 10, None, None, g)
            for i in range(900) for g in [draw.choice("AAAAAAAAABBC")]]
    frame = spark.createDataFrame(rows, "id string, rating double, price string, review_count long, latitude double, longitude double, grade string")
    examples = listing_grades.with_features(frame).join(frame.select("id", "grade"), "id")
    model, accuracy = listing_grades.learn_listing_grades(examples)
    assert accuracy.first()[0] > 0.8
    found = listing_grades.suggested(model, examples).collect()
    assert len(found) == 900 and all(abs(r.p_a + r.p_b + r.p_c - 1) < 1e-6 for r in found)
    none, unknown = listing_grades.learn_listing_grades(examples.where(F.lit(False)))
    assert none is None and unknown.first()[0] is None
    assert {r.suggested_grade for r in listing_grades.suggested(none, examples).collect()} == {"A"}
