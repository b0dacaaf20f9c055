"""The inspection history of listings, worked out by hand."""

from inspectra.operators import ratings


def test_history_pools_scored_rows_and_takes_the_latest_grade(spark):
    # Two establishments of one listing, made up for the test; the second has no scores.
    rows = [(1, "01/05/2023", 10, "A", "Critical"), (1, "01/05/2023", 20, "C", "Not Critical"),
            (2, "03/01/2024", None, "B", "Critical"), (2, "03/01/2024", None, "B", "Critical")]
    inspections = spark.createDataFrame(
        rows, "camis long, inspection_date string, score int, grade string, critical_flag string")
    history = ratings.establishment_history(inspections)
    edges = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y")], "camis long, id string")
    listings = spark.createDataFrame([("x", 4.0), ("y", 3.0)], "id string, rating double")
    got = {r.id: r for r in ratings.listing_history(edges, history, listings).collect()}
    assert (got["x"].mean_score, got["x"].latest_grade, got["x"].share_b, got["x"].critical_share) == (15.0, 2.0, 0.5, 0.75)
    assert (got["y"].mean_score, got["y"].latest_grade) == (15.0, 2.0)  # no scores: the mean of the others
