"""Views for SQL, the JSON listings reader and small operators."""

import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from inspectra.operators import prepare, sampling
from inspectra.sources import readers, views


def test_register_tables_and_query_with_sql(spark, sf_small):
    views.register_tables(spark, sf_small)
    by_sql = spark.sql("SELECT grade, count(*) AS n FROM inspections GROUP BY grade").collect()
    by_df = readers.read_inspections(spark, readers.table_path(sf_small, "inspections")).groupBy("grade").count().collect()
    assert Counter(map(tuple, by_sql)) == Counter(map(tuple, by_df))


def test_json_listing_responses(spark):
    # Two search responses made up for the test: one with businesses, one failed.
    lines = [
        {"request_id": "r1", "fetched_at": "2017-03-01T03:35:04", "businesses": [
            {"id": "b1", "name": "Joe Pizza", "display_phone": "(212) 555-0100", "distance": 5.5,
             "categories": [{"alias": "pizza", "title": "Pizza"}], "rating": 4.5, "review_count": 10,
             "coordinates": {"latitude": 40.7, "longitude": -73.9}, "price": "$$",
             "location": {"address1": "1 Main St", "city": "New York", "zip_code": "10001",
                          "country": "US", "state": "NY"}}]},
        {"request_id": "r2", "fetched_at": "2017-03-02T00:00:00", "businesses": None},
    ]
    path = tempfile.mkdtemp(prefix="json-", dir="/tmp") + "/responses.json"
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(x) for x in lines))
    df = readers.read_listing_responses_json(spark, path)
    flat = prepare.flat_listings(df).collect()
    assert len(flat) == 1 and flat[0].food == ["Pizza"] and flat[0].address1 == "1 Main St"
    assert prepare.explode_listings(df).count() == 1


def test_filter_class_and_first_n(spark):
    df = spark.createDataFrame([("A", 3), ("B", 1), ("A", 1), ("A", 2)], "grade string, v int")
    assert prepare.filter_class(df, "A").count() == 3
    assert [r.v for r in sampling.first_n(df, 2, [F.col("v"), F.col("grade")]).collect()] == [1, 1]
