"""Streams over small feeds: restarts, replays, and a new checkpoint over old results.  All rows are made up for the test."""

import datetime as dt

import pytest

from inspectra.session import new_output_dir
from inspectra.sources.schemas import INSPECTIONS
from inspectra.streaming import  upsert


def deliver(spark, feed, rows):
    """Append (camis, inspection_date, code, score, grade, day loaded) rows to the feed as one file."""
    named = [dict(camis=c, inspection_date=d, inspection_type="Cycle", violation_code=v, score=s, grade=g,
                  record_date=dt.datetime(2024, 1, day)) for c, d, v, s, g, day in rows]
    full = [tuple(r.get(f.name) for f in INSPECTIONS) for r in named]
    spark.createDataFrame(full, INSPECTIONS).coalesce(1).write.mode("append").parquet(feed)


FIRST = [(1, "03/01/2023", "04L", 12, "A", 1), (2, "05/01/2023", "10F", 20, "B", 1)]
SECOND = [(1, "02/01/2023", "08A", 40, "C", 9), (2, "05/01/2023", "10F", 9, "A", 3), (3, "01/01/2022", None, None, None, 2)]
THIRD = [(1, "04/01/2023", "02G", 30, "C", 5), (1, "04/01/2023", "06D", 30, "C", 5)]


def grades(spark, state):
    return {r.camis: (r.grade, r.n_codes) for r in upsert.current_state(upsert.latest_state(spark, state)).collect()}


@pytest.mark.parametrize("merge_every", [1, 2, 50])
def test_upsert_survives_restarts_and_a_fresh_checkpoint(spark, merge_every):
    feed, other, state, progress = (new_output_dir(spark, n) for n in ("feed", "feed", "state", "progress"))
    run = lambda source, checkpoint: upsert.start_upsert(
        spark, source, state, checkpoint, max_files_per_trigger=1, merge_every=merge_every).awaitTermination()
    deliver(spark, feed, FIRST)
    run(feed, progress)
    assert grades(spark, state) == {1: ("A", 1), 2: ("B", 1)}
    deliver(spark, feed, SECOND)
    run(feed, progress)
    run(feed, progress)  # nothing new
    assert grades(spark, state) == {1: ("A", 1), 2: ("A", 1), 3: (None, 0)}
    # Another stream starts its batch numbers anew: its rows must add to the state all the same.
    deliver(spark, other, THIRD)
    run(other, new_output_dir(spark, "progress"))
    assert grades(spark, state) == {1: ("C", 2), 2: ("A", 1), 3: (None, 0)}
