"""Delivered links against linking everything at once, and visit risks against comparing every pair."""

import pytest
from pyspark.sql import functions as F

from inspectra.operators import risk
from inspectra.plans import flows
from tests.compare import diff


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    # Rows are spread over three quarters, so that old and new ones meet in both directions.
    spread = lambda rows, time: rows.withColumn(time, F.to_timestamp(F.concat(
        F.lit("2020-0"), (F.pmod(F.xxhash64(*rows.columns[:9]), F.lit(3)) * 3 + 1).cast("string"), F.lit("-15"))))
    return spread(flows.inspections(spark, sf_small), "record_date"), spread(flows.responses(spark, sf_small), "fetched_at")


def test_risks_are_ranked_and_measured_on_last_visits(spark, odd_dir):
    found = risk.next_visit_risk(flows.inspections(spark, odd_dir)).orderBy("risk_rank").collect()
    assert [r.risk_rank for r in found] == list(range(1, len(found) + 1))
    assert [(r.risk, r.camis) for r in found] == sorted(((r.risk, r.camis) for r in found), key=lambda x: (-x[0], x[1]))
    assert len({r.auc for r in found}) == 1 and found[0].auc > 0.6 and all(0 <= r.risk <= 1 for r in found)


def test_histories_hold_earlier_visits_only(spark):
    columns = "camis long, inspection_date string, score int, inspection_type string"
    rows = [(1, "01/02/2020", 10, "x"), (1, "01/02/2020", 30, "x"), (1, "03/02/2020", None, "x"), (1, "05/02/2020", 8, "x"), (2, "bad", 9, "x")]
    found = risk.visit_histories(spark.createDataFrame(rows, columns)).orderBy(F.col("day").asc_nulls_last()).collect()
    assert [(r.bad, r.n_visits, r.last_score, r.last_scored) for r in found] == [
        (1.0, 0, 0.0, False), (None, 1, 30.0, False), (0.0, 2, 30.0, True), (None, 3, 8.0, None)]
    few = risk.next_visit_risk(spark.createDataFrame(rows, columns)).collect()
    assert [(r.camis, r.n_visits, r.risk, r.risk_rank, r.auc) for r in few] == [(1, 3, 0.5, 1, None)]
    assert risk.next_visit_risk(spark.createDataFrame([], columns)).count() == 0
