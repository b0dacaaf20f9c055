"""Sampling against brute force on small made-up rows, copies and nulls included."""

import hashlib
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from inspectra.plans import jobs
from inspectra.operators import sampling
from inspectra.session import new_output_dir


def brute_smallest(rows, n_per_group, key_index, group_index):
    def key(r):
        h = hashlib.md5(str(r[key_index]).encode()).hexdigest()
        return (h, tuple((x is not None, x) for x in r))
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[group_index], []).append(r)
    for g, rs in groups.items():
        out += sorted(rs, key=key)[: n_per_group]
    return Counter(out)


def make_rows():
    rows = []
    for i in range(300):
        rows.append(("A" if i % 3 else "B", f"k{i % 97}", i % 7 if i % 11 else None))
    rows += [("A", "hot", 1)] * 250
    rows += [("B", None, None)] * 5
    return rows


def test_smallest_n_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "g string, k string, v int")
    key = F.md5(F.coalesce(F.col("k"), F.lit("None")))
    for prefix in (1, 2, 4):
        got = sampling.smallest_n(df, F.lit(120), key, ["g"], prefix_chars=prefix).collect()
        norm = [("None" if r.k is None else r.k) for r in got]
        assert len(got) == 120 + 105
        expected = brute_smallest([(g, "None" if k is None else k, v) for g, k, v in rows], 120, 1, 0)
        assert Counter((r.g, k, r.v) for r, k in zip(got, norm)) == expected


def test_smallest_n_more_than_available(spark):
    df = spark.createDataFrame([("A", "x", 1)] * 3 + [("B", "y", 2)], "g string, k string, v int")
    got = sampling.smallest_n(df, F.lit(10), F.md5("k"), ["g"]).collect()
    assert Counter(tuple(r) for r in got) == Counter([("A", "x", 1)] * 3 + [("B", "y", 2)])


def test_smallest_n_survives_repartition(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "g string, k string, v int")
    key = F.md5(F.coalesce(F.col("k"), F.lit("None")))
    a = sampling.smallest_n(df, F.lit(50), key, ["g"]).collect()
    b = sampling.smallest_n(df.repartition(13), F.lit(50), key, ["g"]).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_repeat_rows_large_counts(spark):
    df = spark.createDataFrame([("a", 10000), ("b", 0), ("c", 1)], "x string, n long")
    got = sampling.repeat_rows(df, "n", chunk=64).groupBy("x").count().collect()
    assert dict((r.x, r["count"]) for r in got) == {"a": 10000, "c": 1}


def test_sample_exact_is_sub_multiset(spark):
    rows = [(i % 10, f"r{i % 4}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = sampling.sample_exact(df, 37, seed=7).collect()
    assert len(got) == 37
    have = Counter(rows)
    assert all(have[k] >= c for k, c in Counter(map(tuple, got)).items())
    again = sampling.sample_exact(df, 37, seed=7).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    assert len(sampling.sample_exact(df, 1000, seed=7).collect()) == 200


def test_split_disjoint_and_complete(spark):
    df = spark.range(20000)
    split = sampling.train_test_split(df, 0.7, seed=3)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == 20000
    assert abs(counts["train"] / 20000 - 0.7) < 0.01
    again = sampling.train_test_split(df, 0.7, seed=3)
    assert split.exceptAll(again).count() == 0


def test_balanced_sample_equal_classes_before_null_filter(spark, sf_small):
    from inspectra.plans import flows
    linked = flows.linked_rows(spark, sf_small)
    graded = flows.graded_rows(linked)
    rows = graded.where(F.col("grade").isin("A", "B", "C"))
    sample = sampling.smallest_n(
        rows, F.max(F.when(F.col("grade") == "C", F.col("_group_rows"))).over(Window.partitionBy()),
        sampling.balance_hash(), ["grade"],
    )
    per = {r.grade: r["count"] for r in sample.groupBy("grade").count().collect()}
    n_c = rows.where("grade = 'C'").count()
    assert per.get("C", 0) == n_c
    assert per.get("A", 0) == min(n_c, rows.where("grade = 'A'").count())
    assert per.get("B", 0) == min(n_c, rows.where("grade = 'B'").count())


def test_split_by_key_keeps_groups_whole(spark):
    df = spark.range(30000).select((F.col("id") % 3000).alias("k"), F.col("id"))
    split = sampling.train_test_split(df, 0.7, seed=5, keys=["k"])
    sides = split.groupBy("k").agg(F.count_distinct("split").alias("n")).where("n > 1").count()
    assert sides == 0
    share = split.where("split = 'train'").count() / 30000
    assert abs(share - 0.7) < 0.05
    again = sampling.train_test_split(df.repartition(7), 0.7, seed=5, keys=["k"])
    assert split.exceptAll(again).count() == 0


def test_prefix_for_rows_grows_with_rows_and_is_capped():
    assert sampling.prefix_for_rows(0) == 1
    assert sampling.prefix_for_rows(100_000) == 2
    assert sampling.prefix_for_rows(5_000_000) == 3
    assert sampling.prefix_for_rows(10_000_000) == 4
    assert sampling.prefix_for_rows(10**12) == 4


def test_trivial_name_length():
    import pytest

    from inspectra.operators.linkage import trivial_name_length

    assert trivial_name_length(0.8) == 1
    assert trivial_name_length(0.5) == 1
    assert trivial_name_length(0.3) == 3
    assert trivial_name_length(0.8, min_matches=1) == -1
    with pytest.raises(ValueError):
        trivial_name_length(0.0)


def test_draws_from_files_do_not_depend_on_the_split(spark, sf_small):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in (before, "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = jobs.sample_exact(spark, sf_small, 50).collect()
            split = jobs.train_test_split(spark, sf_small).groupBy("split").count().collect()
            found.append((sorted(map(str, rows)), sorted(map(tuple, split))))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1]


def test_rows_of_partition_folders_have_draws_of_their_own(spark, sf_small):
    folder = new_output_dir(spark, "by-boro")
    rows = spark.read.parquet(f"{sf_small}/inspections.parquet").limit(2000).coalesce(1)
    rows.write.partitionBy("boro").parquet(folder)
    drawn = spark.read.parquet(folder).select(sampling.file_row_hash(42).alias("draw"))
    assert drawn.distinct().count() == drawn.count() == rows.count()
