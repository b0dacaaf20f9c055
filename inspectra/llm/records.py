"""Token ids in binary record files with an offset index.

A record is framed as: payload length (8 bytes), masked checksum of those bytes
(4), payload, masked checksum of the payload (4), all little-endian.  Checksums
are CRC-32, rotated and shifted by a constant so that data holding checksums
stays checkable.  A payload is the width of an id in bytes (1), the doc_id (8)
and the ids.

The index is a Parquet table with a row per record: its file, position and size.
Readers take any rows of it, in any order, and seek: a shuffled epoch is a
shuffled index.  Files are written under a name of the attempt and then renamed,
so a repeated or doubled task leaves one whole file.

Null texts count as empty: the end token alone.  A null doc_id is kept as null.
Rows that repeat a doc_id get a record each, ordered by text, so that a repeated
task writes the same file again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.files import whole_file
from inspectra.llm.texts import arrow_schema, record_batch, texts_of
from inspectra.llm.tokens import default_tokenizer, encoder
from inspectra.session import new_output_dir

NO_ID = -(1 << 63)
INDEX = "part int, file string, position long, size long, n_tokens long, start long"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record; ``ids`` are unsigned 32-bit integers and are stored in ``width`` bytes each."""
    stored = ids if width == 4 else np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
    payload = struct.pack("<Bq", width, NO_ID if doc_id is None else doc_id) + stored
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))])


def unframe(record: bytes) -> tuple[int | None, bytes]:
    """The doc_id and ids (unsigned 32-bit) of a record; a damaged one raises ValueError."""
    payload = record[12:-4]
    if (len(record) < 25 or struct.unpack("<QI", record[:12]) != (len(payload), masked(record[:8]))
            or struct.unpack("<I", record[-4:])[0] != masked(payload)):
        raise ValueError("damaged record")
    width, doc_id = struct.unpack("<Bq", payload[:9])
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload[9:], f"<u{width}").astype("<u4").tobytes()


def write_records(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, end_id: int = 2) -> str:
    """Write every document's ids, in ascending doc_id order across and within files; returns the folder."""
    path, end = tokenizer or default_tokenizer(), np.array([end_id], "<u4").tobytes()
    folder = folder or new_output_dir(docs.sparkSession, "token-records")
    arrow = arrow_schema(INDEX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), encoder(path)
        name, position, start = f"records-{task.partitionId():06d}.bin", 0, 0
        with whole_file(folder, name) as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encode(text.as_py()) + end
                    record = frame(doc_id, ids, encode.width)
                    out.write(record)
                    rows.append((task.partitionId(), name, position, len(record), len(ids) // 4, start))
                    position, start = position + len(record), start + len(ids) // 4
                if rows:
                    yield record_batch(rows, arrow)

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return folder


def read_index(spark, folder: str) -> DataFrame:
    """The offset index; ``start`` counts the ids of all documents before, over all files."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row per file: few, however long the files are.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(before, "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the records that the index rows name, checked."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, source = None, None
        for batch in batches:
            rows, held = [], 0
            for file, position, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                if file != opened:
                    if source:
                        source.close()
                    opened, source = file, store.open_input_file(f"{root}/{file}")
                source.seek(position)
                doc_id, ids = unframe(source.read(size))
                rows.append((doc_id, start, len(ids) // 4, ids))
                held += len(ids)
                if held > 16_000_000:
                    yield record_batch(rows, arrow)
                    rows, held = [], 0
            if rows:
                yield record_batch(rows, arrow)
        if source:
            source.close()

    return index.select("file", "position", "size", "start").mapInArrow(run, schema)
