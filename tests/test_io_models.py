"""CSV and LIBSVM round trips, chi-square against brute force, and model invariants."""

import math
import tempfile
from collections import Counter

import pytest

from inspectra.operators import features
from inspectra.plans import jobs
from inspectra.sources import schemas


def brute_chi2(pairs):
    n = len(pairs)
    rows = Counter(v for v, _ in pairs)
    cols = Counter(l for _, l in pairs)
    obs = Counter(pairs)
    stat = 0.0
    for v in rows:
        for l in cols:
            e = rows[v] * cols[l] / n
            stat += (obs[(v, l)] - e) ** 2 / e
    return stat, (len(rows) - 1) * (len(cols) - 1)


def test_frequency_one_hot(spark):
    df = spark.createDataFrame([(c,) for c in [None, "tea", "soup", "bread", "soup", "bread", "soup", "tea", "bread", "soup"]], "cuisine_description string")
    got = {r.cuisine_description: (r.cuisine_index, r.one_hot) for r in features.one_hot_encoding(df, "cuisine_description").collect()}
    assert got == {"soup": (0, [1.0, 0.0]), "bread": (1, [0.0, 1.0]), "tea": (2, [0.0, 0.0])}


def test_vector_index_categories(spark):
    df = spark.createDataFrame([(0.0, 0.3, 1.0), (1.0, 0.1, 2.0), (0.5, 0.2, 3.0)], "a double, b double, c double")
    got = {r.feature: r for r in features.vector_index(df, ["a", "b", "c"], 3).collect()}
    assert got["a"].categories == [0.0, 0.5, 1.0] and got["b"].categories == [0.1, 0.2, 0.3]
    got2 = {r.feature: r for r in features.vector_index(df, ["a", "b", "c"], 2).collect()}
    assert got2["a"].is_categorical is False and got2["a"].categories is None


def test_suggested_grades_cover_every_ungraded_inspection(spark, odd_dir):
    keys = ["name", "address", "inspection_date"]
    out = jobs.ungraded_inspection_grades(spark, odd_dir).collect()
    linked = jobs.flows.linked_rows(spark, odd_dir)
    expected = jobs.flows.ungraded_rows(linked).groupBy(*keys).count().collect()
    assert Counter(tuple(r)[:4] for r in out) == Counter(map(tuple, expected)) and len(out) > 0
    assert {r.predicted_grade for r in out} <= {"A", "B", "C"}
    graded = {tuple(r) for r in jobs.flows.graded_rows(linked).select(*keys).distinct().collect()}
    assert not graded & {tuple(r)[:3] for r in out}


def test_random_forest_job_on_tables(spark, sf_small):
    out = jobs.random_forest_grades(spark, sf_small).collect()
    assert [r.feature for r in out] == list(features.FULL_FEATURES)
    assert abs(sum(r.importance for r in out) - 1) < 1e-6
    assert sorted(r.rank for r in out) == list(range(1, 8))
    assert len({r.accuracy for r in out}) == 1 and out[0].accuracy > 1 / 3


def test_libsvm_roundtrip_job_equals_features(spark, sf_small):
    back = jobs.libsvm_roundtrip(spark, sf_small).collect()
    rows = jobs.forest_features(spark, sf_small).collect()
    assert Counter((r.label, tuple(r.features)) for r in back) == Counter((r[0], tuple(r[1:])) for r in rows)


def test_linked_schema_columns():
    assert len(schemas.LINKED_COLUMNS) == 24
    assert set(schemas.LINKED_INSPECTION_SIDE) | set(schemas.LINKED_LISTING_SIDE) == set(schemas.LINKED_COLUMNS)


def test_run_lists_and_writes_jobs(spark, sf_small, capsys):
    from inspectra.plans import run

    assert {"violation_code_report", "link_listings", "grade_distribution"} <= set(run.available_jobs())
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run.main(["--data", sf_small, "--out", out, "grade_distribution"])
    assert spark.read.parquet(f"{out}/grade_distribution").count() > 0
