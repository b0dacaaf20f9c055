"""Running a Python function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def texts_of(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every row, a null text as an empty one; other columns fall away."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def map_texts(docs: DataFrame, rows_of: Callable[[int | None, str], Iterable[tuple]], schema: str,
              as_bytes: bool = False) -> DataFrame:
    """The rows that ``rows_of(doc_id, text)`` gives for every document; bytes are UTF-8.

    Spark hands the texts over in Arrow batches that are bounded in bytes, and
    results leave in batches of a few thousand rows.
    """
    frame = texts_of(docs)
    if as_bytes:
        frame = frame.withColumn("text", F.col("text").cast("binary"))
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out.extend(rows_of(doc_id, text.as_py()))
                if len(out) >= 4096:
                    yield record_batch(out, arrow)
                    out = []
            if out:
                yield record_batch(out, arrow)

    return frame.mapInArrow(run, schema)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a Spark schema; only the driver can read the schema text."""
    return to_arrow_schema(StructType.fromDDL(schema))
