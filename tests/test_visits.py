"""Rules and period profiles against plain Python, and small jobs against the tables they select from."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from inspectra.operators import visits
from inspectra.plans import jobs
from tests.compare import diff


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/inspections.parquet")


def test_rules_equal_counting_every_set_of_codes(rows):
    cited, grades = defaultdict(set), defaultdict(str)
    for r in visits.dated_rows(rows).select("camis", "day", "violation_code", "grade").collect():
        if r.violation_code is not None:
            cited[r.camis, r.day].add(r.violation_code)
        if r.grade in ("A", "B", "C"):
            grades[r.camis, r.day] = max(grades[r.camis, r.day], r.grade)
    n, sets = len(cited), Counter()
    for visit, codes in cited.items():
        for size in range(1, len(codes) + 1):
            for some in combinations(sorted(codes), size):
                sets[some, ""] += 1
                if grades[visit]:
                    sets[some, grades[visit]] += 1
    by_grade = Counter(g for v in cited if (g := grades[v]))
    want = {}
    for (codes, grade), both in sets.items():
        if both * 200 >= n:
            options = [(codes, "grade", grade, by_grade[grade])] if grade else [
                (tuple(c for c in codes if c != one), "code", one, sets[(one,), ""]) for one in codes if len(codes) > 1]
            want |= {(a, kind, c): (both, sets[a, ""], n_c) for a, kind, c, n_c in options}
    found = visits.violation_rules(rows).collect()
    assert {(tuple(r.antecedent), r.kind, r.consequent): (r.n_both, r.n_antecedent, r.n_consequent) for r in found} == want
    assert all(abs(r.lift - r.n_both / r.n_antecedent / (r.n_consequent / n)) < 1e-9 for r in found)
    assert visits.violation_rules(rows.limit(0)).count() == 0


def test_merged_periods_stay_close_to_exact_counts(rows, spark, odd_dir):
    exact = defaultdict(list)
    days = visits.dated_rows(rows.withColumn("inspection_type", F.lit("any")))  # no type is excluded here
    for r in days.where("violation_code IS NOT NULL").select("camis", "day", "violation_code", "score").collect():
        for period in (str(r.day.year), f"{r.day.year}-Q{(r.day.month + 2) // 3}", "all"):
            exact[r.violation_code, period].append((r.camis, r.score))
    found = {(r.violation_code, r.period): r for r in jobs.code_profile_periods(spark, odd_dir).collect()}
    assert found.keys() == exact.keys()
    for key, seen in exact.items():
        r, scores = found[key], [s for _, s in seen if s is not None and s >= 0]
        assert r.n_rows == len(seen) and abs(r.approx_camis - len({c for c, _ in seen})) <= 0.1 * r.approx_camis
        assert (r.median_score is None) == (not scores)
        if scores:
            assert r.median_score in scores
            assert max(sum(s < r.median_score for s in scores), sum(s > r.median_score for s in scores)) <= 0.55 * len(scores)


def test_classes_together_are_the_graded_rows(spark, odd_dir):
    graded = [tuple(r) for r in jobs.graded_inspections(spark, odd_dir).collect()]
    parts = [tuple(r) for g in {r[13] for r in graded} for r in jobs.filter_class(spark, odd_dir, g).collect()]
    assert diff(parts, graded) == ([], [])


def test_first_rows_come_in_order(spark, odd_dir):
    everything = [tuple(r) for r in jobs.features_full(spark, odd_dir).collect()]
    order = lambda r: (-r[6], *r[:6], r[7])
    assert [tuple(r) for r in jobs.first_n(spark, odd_dir, 60).collect()] == sorted(everything, key=order)[:60]
