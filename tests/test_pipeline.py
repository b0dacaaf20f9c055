"""Properties of the link, recovery, rollup, profile and estimate stages."""

from collections import Counter

from pyspark.sql import functions as F

from inspectra.operators import estimate, features, linkage, prepare, profiles
from inspectra.plans import flows, jobs
from inspectra.sources.schemas import LINKED


def test_exact_links_are_fuzzy_links(spark, odd_dir):
    exact = jobs.link_exact(spark, odd_dir)
    fuzzy = flows.linked_rows(spark, odd_dir)
    assert exact.exceptAll(fuzzy).count() == 0
    assert fuzzy.count() >= exact.count()


def test_link_plan_has_no_nested_loop_or_python(spark, sf_small):
    plan = flows.linked_rows(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rollup_counts_sum_to_linked_rows(spark, odd_dir):
    linked = flows.linked_rows(spark, odd_dir)
    rollup = linkage.restaurant_rollup(linked)
    total = rollup.agg(F.sum("violation_count")).first()[0]
    assert total == linked.count()
    sizes = rollup.select(F.sum(F.size("violation_codes"))).first()[0]
    assert sizes == total


def test_rollup_latest_row_and_blank_codes(spark):
    rows = [
        ("1", None, "Joe", "1 Main St", None, None, None, None, None, "12/31/2016", "04L", "1 Main St",
         10, "A", "t", "c", "f", "Joe", None, None, None, None, "b", "z"),
        ("1", None, "Joe", "1 Main St", None, None, None, None, None, "01/02/2017", "04L", "1 Main St",
         20, None, "t", "c", "f", "Joe", None, None, None, None, "b", "z"),
        (None, None, "Ann", "2 Main St", None, None, None, None, None, "01/02/2017", None, "2 Main St",
         5, "A", "t", "c", "f", "Ann", None, None, None, None, "b", "z"),
        ("", None, "Bob", "3 Main St", None, None, None, None, None, "bad date", None, "3 Main St",
         5, "B", "t", "c", "f", "Bob", None, None, None, None, "b", "z"),
    ]
    df = spark.createDataFrame(rows, LINKED)
    out = {r.phone: r for r in linkage.restaurant_rollup(df).collect()}
    assert out["1"].violation_codes == ["04L", "04L"] and out["1"].violation_count == 2
    assert out["1"].inspection_date == "01/02/2017" and out["1"].grade is None
    assert out[""].violation_codes == ["", ""] and out[""].violation_count == 2
    assert out[""].name == "Ann"


def test_recovery_is_idempotent(spark, odd_dir):
    linked = flows.linked_rows(spark, odd_dir)
    keys = ["name", "address", "inspection_date"]
    once = prepare.recover_grades(linked, keys)
    twice = prepare.recover_grades(once, keys)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_recovery_fills_and_overwrites(spark):
    df = spark.createDataFrame(
        [(1, "d", "A"), (1, "d", None), (2, "d", "A"), (2, "d", "B"), (3, "d", None), (3, "d", None)],
        "k int, d string, grade string",
    )
    got = sorted(tuple(r) for r in prepare.recover_grades(df, ["k", "d"]).collect())
    assert got == [(1, "d", "A"), (1, "d", "A"), (2, "d", "B"), (2, "d", "B"), (3, "d", None), (3, "d", None)]


def test_exclude_types_case_sensitive(spark):
    df = spark.createDataFrame(
        [("Cycle / reopening visit",), ("Cycle / Reopening visit",), ("Re-opening",),
         ("Pre-permit (Non-operational)",), (None,)], "inspection_type string")
    got = [r[0] for r in prepare.exclude_inspection_types(df).collect()]
    assert got == ["Cycle / Reopening visit", "Re-opening", None]


def valid_rows():
    """Per code, rows graded A, B and C that all have one score; made up for the test."""
    table = {"11A": (30, 10, 5, 10), "12B": (5, 20, 10, 20), "13C": (2, 3, 9, 33), "14D": (6, 1, 2, 30)}
    return [(code, score, g) for code, (a, b, c, score) in table.items() for g in "A" * a + "B" * b + "C" * c]


def test_code_profiles(spark):
    valid = spark.createDataFrame(valid_rows(), "violation_code string, score int, grade string")
    got = {r.violation_code: r for r in profiles.code_profile(valid).collect()}
    # Scores up to 13 are an A and up to 27 a B; the modal grade is the one with most rows.
    expected = {"11A": ("A", "A"), "12B": ("B", "B"), "13C": ("C", "C"), "14D": ("C", "A")}
    for code, grades in expected.items():
        assert (got[code].mean_grade, got[code].modal_grade) == grades, code
        assert abs(got[code].p_a + got[code].p_b + got[code].p_c - 1) < 1e-12
    joint = profiles.code_grade_joint(valid).agg(F.sum(F.col("j_a") + F.col("j_b") + F.col("j_c"))).first()[0]
    assert abs(joint - 1) < 1e-12


def test_estimates_from_code_weights(spark):
    valid = spark.createDataFrame(valid_rows(), "violation_code string, score int, grade string")
    joint = profiles.code_grade_joint_counts(valid)
    # p1 sums to A 32, B 13, C 14 and p2 to A 13, B 32, C 46; unknown and empty codes weigh nothing.
    restaurants = [("p1", "n1", "A", ["11A", "13C"]), ("p2", "n2", "B", ["13C", "13C", "13C", "13C", "12B"]),
                   ("p3", "n3", "A", ["99Z"]), ("p4", "n4", None, [""]), ("p5", "n5", "A", ["", None])]
    linked = spark.createDataFrame(
        [(phone, name, grade, code, "01/02/2017", 7) for phone, name, grade, codes in restaurants for code in codes],
        "phone string, name string, grade string, violation_code string, inspection_date string, score int")
    counts = linkage.restaurant_code_counts(linked)
    estimates = estimate.restaurant_grade_estimates(linkage.scorable_restaurant_grades(linked), joint, counts)
    assert {r.phone: r.estimated_grade for r in estimates.collect()} == {"p1": "A", "p2": "C", "p3": "A", "p5": "A"}
    err = estimate.estimate_error(estimates).first()
    assert (err.scored, err.wrong) == (4, 1) and err.error_rate == 0.25
    places = estimate.code_weight_lookup(counts, joint, chunk=2).where("phone = 'p2'").orderBy("position").collect()
    assert [(r.position, r.violation_code) for r in places] == [(0, "12B"), (1, "13C"), (2, "13C"), (3, "13C"), (4, "13C")]


def test_minmax_constant_column_unchanged(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (2.0, 5.0)], "x double, y double")
    got = [tuple(r) for r in features.minmax_scale(df, ["x", "y"]).collect()]
    assert got == [(0.0, 5.0), (0.5, 5.0), (1.0, 5.0)]


def test_correlation_constant_is_null_and_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profiles.correlation_matrix(df, ("a", "b", "c")).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert abs(got[("a", "b")] - got[("b", "a")]) < 1e-15 and 0.98 < got[("a", "b")] < 1.0


def test_probabilities_and_counts_on_tables(spark, odd_dir):
    valid = prepare.valid_violations(flows.inspections(spark, odd_dir))
    counts = profiles.code_grade_counts(valid)
    assert counts.agg(F.sum(F.col("n_a") + F.col("n_b") + F.col("n_c"))).first()[0] == valid.count()
    assert counts.where(F.col("n_a") + F.col("n_b") + F.col("n_c") < 1).count() == 0


def test_grade_distribution_sums(spark, odd_dir):
    insp = flows.inspections(spark, odd_dir)
    dist = profiles.grade_distribution(insp)
    assert dist.agg(F.sum("n_rows")).first()[0] == insp.count()
    assert Counter(r.grade for r in dist.collect())[None] == 1


def brute_pairs(ins, lst, ratio, min_matches):
    import math
    import re

    def tokens(s):
        return re.split(r"[ \t\n\x0b\f\r]+", re.sub(r"[ \t\n\x0b\f\r]+$", "", s or ""))

    def digits(s):
        return re.sub(r"[^0-9]", "", s or "")

    out = set()
    for a, n, p in ins:
        for a1, ln, dp in lst:
            if a is None or a != a1:
                continue
            ta, tb = tokens(n), tokens(ln)
            overlap = sum(min(ta.count(t), tb.count(t)) for t in set(ta) if t != "")
            need = max(math.floor(ratio * min(len(ta), len(tb))), min_matches)
            if digits(p) == digits(dp) or overlap >= need:
                out.add((a, n, p, ln, dp))
    return out


def test_blocked_key_matching_equals_all_pairs(spark):
    # Names, addresses and phones made up for the test, with odd spacing,
    # repeated tokens, empty and missing values.
    ins = [("1 Main", "Joe Pizza", "2125550100"), ("1 Main", "Solo", None), ("1 Main", "", "x"),
           ("1 Main", " Lead Cafe", "1"), ("1 Main", "A A B", "2"), ("2 Elm", "Taco Hut Grill", "3"),
           ("2 Elm", None, "4"), ("3 Oak", "Big Deli", "5"), ("1 Main", "A B C D E", "6")]
    lst = [("1 Main", "Ray Pizza", "(212) 555-0100"), ("1 Main", "joe pizza", "9"), ("1 Main", "A A D", "8"),
           ("1 Main", "Lead Cafe", "7"), ("2 Elm", "Hut Grill Taco", "0"), ("2 Elm", "X", None),
           ("1 Main", "A B C D X", "11"), ("1 Main", "A C D", "12"), ("4 Ash", "Big Deli", "5")]
    ik = spark.createDataFrame(ins, "address string, name string, phone string")
    lk = spark.createDataFrame(lst, "address1 string, listing_name string, display_phone string")
    for ratio, mm in ((0.8, 0), (0.5, 0), (0.8, 1), (0.3, 0)):
        got = {tuple(r) for r in linkage.link_key_pairs(ik, lk, "fuzzy", ratio, mm).collect()}
        assert got == brute_pairs(ins, lst, ratio, mm), (ratio, mm)


def test_require_phone_drops_digit_free_phone_links(spark):
    ik = spark.createDataFrame([("1 Main", "Alpha Beta", ""), ("1 Main", "Gamma Delta", "212")],
                               "address string, name string, phone string")
    lk = spark.createDataFrame([("1 Main", "Zeta Eta", "n/a"), ("1 Main", "Theta Iota", "(2) 1-2")],
                               "address1 string, listing_name string, display_phone string")
    loose = {(r.name, r.listing_name) for r in linkage.link_key_pairs(ik, lk).collect()}
    strict = {(r.name, r.listing_name) for r in linkage.link_key_pairs(ik, lk, require_phone=True).collect()}
    assert loose == {("Alpha Beta", "Zeta Eta"), ("Gamma Delta", "Theta Iota")}
    assert strict == {("Gamma Delta", "Theta Iota")}


def test_ordinal_correlation_on_complete_rows(spark, sf_small):
    linked = flows.linked_rows(spark, sf_small)
    vals = profiles.correlation_inputs(linked, "ordinal")
    assert vals.count() == linked.dropna(subset=["rating", "price", "review_count", "score", "grade"]).count()
    got = {(r.col_a, r.col_b): r.corr for r in profiles.correlation_matrix(vals).collect()}
    assert len(got) == 25 and all(v is None or -1 - 1e-9 <= v <= 1 + 1e-9 for v in got.values())


def test_main_jobs_stay_in_the_jvm(spark, sf_small):
    for name in ("violation_code_report", "grade_estimate_check", "restaurant_rollup", "estimate_grade",
                 "harsh_grade_flags", "listing_correlation"):
        df = getattr(jobs, name)(spark, sf_small)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_quarantine_jobs_partition_the_rows(spark, odd_dir):
    import tempfile

    total = flows.inspections(spark, odd_dir).count()
    base = tempfile.mkdtemp(prefix="validate-", dir="/tmp") + "/v"
    counts = {r.rule: r.n_rows for r in jobs.inspection_validation(spark, odd_dir, out_dir=base).collect()}
    assert set(counts) == {"bad_date", "negative_score", "unknown_grade", "unknown_code", "bad_phone"}
    bad = spark.read.parquet(f"{base}/table=quarantine")
    clean = spark.read.parquet(f"{base}/table=clean")
    assert bad.count() + clean.count() == total
    exploded = bad.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in exploded} == {k: v for k, v in counts.items() if v}

    base = tempfile.mkdtemp(prefix="late-", dir="/tmp") + "/l"
    late = jobs.late_record_quarantine(spark, odd_dir, 90, out_dir=base)
    n_late = late.count()
    assert late.where("lag_days <= 90").count() == 0
    assert n_late + spark.read.parquet(f"{base}/table=main").count() == total
