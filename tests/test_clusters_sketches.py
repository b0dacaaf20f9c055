"""Link clusters against union-find, sketches against exact answers, rating models on held-out rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from inspectra.operators import clusters, profiles, ratings
from inspectra.plans import flows


def union_find_clusters(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, i in edges:
        a, b = find(("camis", c)), find(("listing", i))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        smallest = min(n[1] for n in nodes if n[0] == "camis")
        for kind, v in nodes:
            out[(kind, str(v))] = (smallest, len(nodes))
    return out


def test_connected_clusters_small_graph(spark):
    edges = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (7, "z"), (9, "w"), (8, "w")]
    df = spark.createDataFrame(edges, "camis long, id string")
    got = {(r.node_kind, r.node): (r.cluster, r.cluster_size) for r in clusters.connected_clusters(df).collect()}
    assert got == union_find_clusters(edges)


def test_link_clusters_on_tables(spark, odd_dir):
    insp, resp = flows.inspections(spark, odd_dir), flows.responses(spark, odd_dir)
    edges = clusters.link_edges(insp, resp)
    pairs = [(r.camis, r.id) for r in edges.collect()]
    got = {(r.node_kind, r.node): (r.cluster, r.cluster_size) for r in clusters.connected_clusters(edges).collect()}
    assert got == union_find_clusters(pairs)


def test_approx_restaurants_per_code_within_five_percent(spark, odd_dir):
    insp = flows.inspections(spark, odd_dir)
    approx = profiles.approx_restaurants_per_code(insp)
    exact = insp.where(F.col("violation_code").isNotNull()).groupBy("violation_code").agg(
        F.count_distinct("camis").alias("exact"), F.count(F.lit(1)).alias("rows"))
    for r in approx.join(exact, "violation_code").collect():
        assert r.n_rows == r.rows
        assert abs(r.approx_camis - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_error(spark, odd_dir):
    insp = flows.inspections(spark, odd_dir)
    got = {r.grade: r for r in profiles.approx_score_quantiles(insp).collect()}
    for grade in ("A", "B", "C"):
        scores = sorted(r.score for r in insp.where((F.col("grade") == grade) & F.col("score").isNotNull()).collect())
        n = len(scores)
        assert got[grade].n_rows == n
        for q, v in ((0.5, got[grade].p50), (0.9, got[grade].p90)):
            assert v in scores
            lo = sum(1 for s in scores if s < v)
            hi = sum(1 for s in scores if s <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_rating_model_beats_mean_on_held_out_rows(spark):
    # Listing histories made up for the test: the rating falls with the share of C grades.
    rows = []
    for i in range(1200):
        share_c = (i % 10) / 10.0
        rows.append((f"id{i}", 1.0 - share_c, 0.0, share_c, 10.0 + 20 * share_c, 0.3, 1.0 + (i % 3),
                     float(10 + i % 7), 5.0 - 3.0 * share_c + ((i * 7) % 5 - 2) * 0.05))
    df = spark.createDataFrame(rows, "id string, share_a double, share_b double, share_c double, "
                                     "mean_score double, critical_share double, latest_grade double, "
                                     "n_rows double, rating double")
    scored, metrics = ratings.predict_ratings(df)
    m = metrics.first()
    assert m.n_test > 200 and m.rmse < 0.5 * m.baseline_rmse
    assert scored.count() == 1200


def test_rating_bias_flags_outliers(spark):
    # Made-up listings: ratings follow the C share except two planted outliers.
    rows = []
    for i in range(300):
        share_c = (i % 10) / 10.0
        rating = 5.0 - 3.0 * share_c + ((i * 7) % 5 - 2) * 0.05
        if i in (11, 12):
            rating = 5.0 if i == 11 else 1.0
            share_c = 0.9 if i == 11 else 0.0
        rows.append((f"id{i}", 1.0 - share_c, 0.0, share_c, 10.0, 0.3, 1.0, 10.0, rating))
    df = spark.createDataFrame(rows, "id string, share_a double, share_b double, share_c double, "
                                     "mean_score double, critical_share double, latest_grade double, "
                                     "n_rows double, rating double")
    flagged = {r.id: r.bias for r in ratings.rating_bias(df).collect()}
    assert flagged.get("id11") == "inflated" and flagged.get("id12") == "deflated"


def test_connected_clusters_long_chain(spark):
    # A chain camis 0 - id 0 - camis 1 - id 1 - ... with the smallest camis at the far end.
    n = 120
    edges = [(n - k, f"i{k}") for k in range(n)] + [(n - k - 1, f"i{k}") for k in range(n)]
    df = spark.createDataFrame(edges, "camis long, id string")
    got = {(r.node_kind, r.node): (r.cluster, r.cluster_size) for r in clusters.connected_clusters(df).collect()}
    assert got == union_find_clusters(edges)
    assert {v for v in got.values()} == {(0, 2 * n + 1)}
