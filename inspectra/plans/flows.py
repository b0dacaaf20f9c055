"""The shared stages of the analysis, as lazy DataFrame plans.

inspections + listing responses -> linked rows -> recovered, filtered graded
rows -> balanced sample -> valid violations -> code weights; linked rows ->
restaurants.  A job that uses one stage in two branches writes it to the
shared folder once (:func:`inspectra.session.materialize`) so it is neither
recomputed nor held in a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators import linkage, prepare, profiles, sampling
from inspectra.session import materialize
from inspectra.sources import readers

KNOWN_GRADE = "known_grade"


def inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_inspections(spark, readers.table_path(data_dir, "inspections"))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_listing_responses(spark, readers.table_path(data_dir, "listing_responses"))


def cuisine_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_cuisine_vocab(spark, readers.table_path(data_dir, "cuisine_vocab"))


def violation_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_violation_catalog(spark, readers.table_path(data_dir, "violation_catalog"))


def linked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.link_listings(inspections(spark, data_dir), responses(spark, data_dir))


def recovered_rows(linked: DataFrame) -> DataFrame:
    """Linked rows with the greatest grade known for their (name, address, inspection_date), taken from
    ``known_grade`` if the rows have it."""
    if KNOWN_GRADE in linked.columns:
        return linked.withColumn("grade", F.col(KNOWN_GRADE)).drop(KNOWN_GRADE)
    return prepare.recover_grades(linked, ["name", "address", "inspection_date"])


def graded_rows(linked: DataFrame) -> DataFrame:
    """Recover grades per (name, address, inspection_date), keep graded rows of
    inspection types that are not excluded."""
    return prepare.exclude_inspection_types(recovered_rows(linked).where(F.col("grade").isNotNull()))


def ungraded_rows(linked: DataFrame) -> DataFrame:
    """Linked rows of real inspections that have no grade even after recovery, without excluded types."""
    return prepare.exclude_inspection_types(recovered_rows(linked).where(
        F.col("grade").isNull() & ~F.col("inspection_date").eqNullSafe("01/01/1900")))


def balanced_rows(linked: DataFrame) -> DataFrame:
    """The balanced sample of the graded rows.

    ``linked`` should be written already (:func:`linked_once`): the sampler reads
    it in several passes, and its row count, then a Parquet footer read, sizes
    the hash buckets.
    """
    return sampling.balanced_sample(graded_rows(linked), prefix_chars=sampling.prefix_for_rows(linked.count()))


def linked_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows with their ``known_grade``, written to the shared folder for jobs that read them more than once."""
    linked = linkage.link_listings(inspections(spark, data_dir), responses(spark, data_dir), known_grade=KNOWN_GRADE)
    return materialize(linked, "linked")


def balanced_joint_counts(linked: DataFrame) -> DataFrame:
    """Integer code-by-grade counts and their total over the valid balanced rows."""
    return profiles.code_grade_joint_counts(prepare.valid_violations(balanced_rows(linked)))
