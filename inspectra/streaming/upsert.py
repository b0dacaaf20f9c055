"""A current-state table of each establishment's latest inspection, merged per batch.

State: for every camis, the row versions of its latest inspection.  Rows are
merged by camis: old and new rows of each camis are pooled, the latest inspection is chosen again (greatest parsed date, then
inspection type) and, within it, only the newest record_date of each
(inspection_date, inspection_type, violation_code) version group is kept.
Older inspections can never become latest again, so nothing else is needed.

Merging is a maximum, so it may be done in any grouping and any number of
times.  A batch therefore writes only its own reduced rows, to
``state/stream=<id>/batch=<number>``.  Every so many batches the stream writes
all of its rows merged, as ``base=<number>``, and reading starts there.  A
replayed batch finds its output committed and writes nothing; a new stream over
an old state adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from inspectra.functions import columns as C
from inspectra.streaming.feed import read_feed
from inspectra.streaming.versions import committed_attempt, folders, stream_id, write_once

STATE = T.StructType(
    [
        T.StructField("camis", T.LongType()),
        T.StructField("inspection_date", T.DateType()),
        T.StructField("inspection_type", T.StringType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("record_date", T.TimestampType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
    ]
)


def state_rows(rows: DataFrame) -> DataFrame:
    """Inspection rows in state form; rows whose date does not parse are ignored."""
    d = C.parse_date("inspection_date")
    return rows.where(d.isNotNull()).select(
        "camis", d.alias("inspection_date"), "inspection_type", "violation_code", "record_date",
        "score", "grade",
    )


def merge_state(pool: DataFrame) -> DataFrame:
    """The state that rows in state form, old and new ones together, amount to.

    Both steps are grouped maxima keyed by camis, so the merge is two
    aggregations and two joins, with no per-camis sort.
    """
    latest = pool.groupBy("camis").agg(
        F.max(F.struct("inspection_date", "inspection_type")).alias("_latest")
    )
    rows = pool.join(latest, "camis").where(
        (F.col("inspection_date") == F.col("_latest.inspection_date"))
        & F.col("inspection_type").eqNullSafe(F.col("_latest.inspection_type"))
    ).drop("_latest")
    newest = rows.groupBy("camis", "violation_code").agg(F.max("record_date").alias("_newest")).select(
        F.col("camis").alias("_camis"), F.col("violation_code").alias("_code"), "_newest"
    )
    kept = rows.join(
        newest,
        (F.col("camis") == F.col("_camis")) & F.col("violation_code").eqNullSafe(F.col("_code"))
        & (F.col("record_date") == F.col("_newest")),
    ).select(*STATE.names)
    return kept.dropDuplicates()


def current_state(state: DataFrame) -> DataFrame:
    """One row per camis: its latest inspection summarised."""
    return state.groupBy("camis").agg(
        F.first("inspection_date").alias("inspection_date"),
        F.first("inspection_type").alias("inspection_type"),
        F.max("score").alias("score"),
        F.max("grade").alias("grade"),
        F.count_distinct("violation_code").alias("n_codes"),
        F.max("record_date").alias("last_record"),
    )


def _stream_rows(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """A stream's newest merged base and the batches after it, up to batch ``before``."""
    number = lambda name: int(name.partition("=")[2])
    found = lambda prefix: [n for n in folders(spark, root, prefix) if before is None or number(n) < before]
    paths, since = [], -1
    for name in reversed(found("base=")):
        if path := committed_attempt(spark, f"{root}/{name}"):
            paths, since = [path], number(name)
            break
    later = [committed_attempt(spark, f"{root}/{n}") for n in found("batch=") if number(n) > since]
    paths += [p for p in later if p]
    return spark.read.schema(STATE).parquet(*paths) if paths else spark.createDataFrame([], STATE)


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state after all committed batches of every stream that wrote to ``state_dir``."""
    pool = spark.createDataFrame([], STATE)
    for name in folders(spark, state_dir, "stream="):
        pool = pool.unionByName(_stream_rows(spark, f"{state_dir}/{name}"))
    return merge_state(pool)


def start_upsert(spark: SparkSession, feed_dir: str, state_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int = 1000, available_now: bool = True, merge_every: int = 50) -> StreamingQuery:
    """Merge every arriving batch into the state table; each ``merge_every``-th writes a merged base."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        root = f"{state_dir}/stream={stream_id(batch)}"
        rows, kind = state_rows(batch), "batch"
        if batch_id % merge_every == merge_every - 1:
            rows, kind = rows.unionByName(_stream_rows(batch.sparkSession, root, before=batch_id)), "base"
        write_once(merge_state(rows), f"{root}/{kind}={batch_id:012d}")

    writer = (
        read_feed(spark, feed_dir, max_files_per_trigger).writeStream
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


__all__ = ["STATE", "state_rows", "merge_state", "current_state", "latest_state", "start_upsert"]
