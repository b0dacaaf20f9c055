"""Reports written in SQL over the project's named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra.operators import clusters, linkage, quality
from inspectra.plans import flows
from inspectra.session import materialize
from inspectra.sources.views import register, register_tables

#: An establishment counts once in every row whose values one of its inspection rows has, so subtotals are counted anew.
AREA_CUISINE = """
WITH places AS (
  SELECT DISTINCT camis, boro, cuisine_description FROM inspections
),
members AS (
  SELECT DISTINCT level, camis, IF(level IN ('both', 'boro'), boro, NULL) AS boro,
         IF(level IN ('both', 'cuisine'), cuisine_description, NULL) AS cuisine_description
  FROM places LATERAL VIEW explode(array('both', 'boro', 'cuisine', 'all')) AS level
),
standing AS (
  SELECT camis, g.grade, m.id, l.rating
  FROM (SELECT DISTINCT camis FROM places)
  LEFT JOIN latest_grades g USING (camis) LEFT JOIN best_listings m USING (camis) LEFT JOIN listings l ON m.id = l.id
)
SELECT level, boro, cuisine_description, count(*) AS n_camis,
       count_if(grade = 'A') AS n_a, count_if(grade = 'B') AS n_b, count_if(grade = 'C') AS n_c,
       count(id) AS n_listed, avg(rating) AS mean_rating
FROM members JOIN standing USING (camis)
GROUP BY level, boro, cuisine_description
"""


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Name the tables and what is derived from them, for SQL.

    Beside the tables themselves: ``linked_rows``, inspections with their
    listings; ``listings``, the current record per business; ``latest_grades``
    and ``best_listings`` per establishment.
    """
    register_tables(spark, data_dir)
    insp, resp = flows.inspections(spark, data_dir), flows.responses(spark, data_dir)
    listings = register(materialize(quality.listing_latest_by_id(resp), "listings"), "listings")
    register(flows.linked_rows(spark, data_dir), "linked_rows")
    register(linkage.latest_graded_inspection(insp), "latest_grades")
    register(clusters.best_listings(insp, resp, listings), "best_listings")


def area_cuisine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current grades and listing ratings by borough and cuisine, with subtotals."""
    register_views(spark, data_dir)
    return spark.sql(AREA_CUISINE)
