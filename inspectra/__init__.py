"""Spark-native analytics for restaurant inspection records and business listings.

The package links city inspection rows to listing search responses, recovers
missing grades, rolls inspections up per restaurant, profiles violation codes,
estimates grades from violation histories and prepares balanced, scaled feature
tables for correlation, feature selection and tree models.  Every operator is a
DataFrame-to-DataFrame (or Column-to-Column) function so that Catalyst plans
the whole flow.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
