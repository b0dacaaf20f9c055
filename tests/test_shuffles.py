"""How much the linked rows and their sample move between tasks: wide rows once, not at every step."""

import contextlib
import datetime
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inspectra.operators import estimate, linkage, sampling
from inspectra.plans import flows
from inspectra.sources.schemas import INSPECTIONS, LINKED_INSPECTION_SIDE, LISTING_RESPONSES


@pytest.fixture
def no_broadcast(spark):
    """Joins as large tables have them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def tables(spark):
    """Made-up inspections of three places and the listings of two, names and phones missing here and there."""
    places = [("CORNER CAFE", "12", "2125550101"), (None, "12", None), ("NOODLE HOUSE", "7", "2125550102"), ("UNLISTED PLACE", "7", "2125550103")]
    visits = [("01/05/2016", None), ("01/05/2016", "B"), ("01/05/2016", "A"), ("03/09/2016", None), ("03/09/2016", "C"), ("07/01/2016", None)]
    day = datetime.datetime(2016, 8, 1)
    rows = [{"camis": i, "dba": name, "building": building, "street": "ELM STREET", "phone": phone, "inspection_date": date, "grade": grade,
             "critical_flag": "Critical", "violation_code": f"0{j}A", "record_date": day}
            for i, (name, building, phone) in enumerate(places) for j, (date, grade) in enumerate(visits)]
    found = [{"id": f"b{i}", "name": name, "display_phone": phone, "location": {"address1": address}} for i, (name, phone, address) in enumerate(
        [("Corner Cafe", "(212) 555-0101", "12 Elm Street"), ("Cafe Corner", None, "12 Elm Street"), ("Noodle House", None, "7 Elm Street")])]
    return (spark.createDataFrame(rows + rows[:3], INSPECTIONS),
            spark.createDataFrame([{"request_id": "r1", "fetched_at": day, "businesses": found}], LISTING_RESPONSES))


def shuffled(df, column):
    """The number of shuffles whose rows carry ``column``."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", text.getvalue())
    assert inputs
    return sum(f"{column}#" in i for i in inputs)


def test_linking_and_recovery_shuffle_inspection_rows_once(tables, no_broadcast):
    linked = linkage.link_listings(*tables, known_grade="known_grade")
    assert shuffled(linked, "critical_flag") == 1


def test_sampling_shuffles_only_the_cut_bucket(spark, tmp_path, no_broadcast):
    spark.range(5000).select(F.lit("A").alias("g"), "id", F.lit("x").alias("wide")).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    sample = sampling.smallest_n(rows, F.lit(1000), F.md5(F.col("id").cast("string")), ["g"])
    assert sample.count() == 1000
    assert shuffled(sample, "wide") == 2  # collapsing and ranking the rows of the cut bucket


def test_repeated_codes_get_weights_before_they_are_written_out(spark, tmp_path, no_broadcast):
    spark.createDataFrame([("p1", "04L", 3), ("p1", "10F", 2)], "phone string, violation_code string, n long").write.parquet(f"{tmp_path}/counts")
    joint = spark.createDataFrame([("04L", 1, 2, 1, 4)], "violation_code string, n_a long, n_b long, n_c long, n_total long")
    places = estimate.code_weight_lookup(spark.read.parquet(f"{tmp_path}/counts"), joint)
    assert [tuple(r)[1:] for r in places.orderBy("position").collect()] == [(i, "04L", 0.25, 0.5, 0.25) for i in range(3)] + [
        (i, "10F", 0.0, 0.0, 0.0) for i in (3, 4)]
    assert shuffled(places, "violation_code") > 0
    assert shuffled(places, "position") == 0


def test_known_grade_equals_recovery_over_linked_rows(tables):
    linked = linkage.link_listings(*tables).collect()
    best = {}
    for r in linked:
        key = r.name, r.address, r.inspection_date
        best[key] = max(best.get(key, ""), r.grade or "")
    expected = Counter((r.name, r.phone, r.listing_name, r.violation_code, best[r.name, r.address, r.inspection_date])
                       for r in linked if best[r.name, r.address, r.inspection_date])
    graded = flows.graded_rows(linkage.link_listings(*tables, known_grade=flows.KNOWN_GRADE)).select(
        "name", "phone", "listing_name", "violation_code", "grade").collect()
    assert {None, "Corner Cafe", "Noodle House"} == {r.name for r in graded}
    assert Counter(map(tuple, graded)) == expected
