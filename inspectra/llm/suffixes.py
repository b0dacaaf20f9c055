"""Removing passages that an earlier document has, by sorting sampled suffixes and inducing the rest.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller doc_id.  Sorting every suffix of a corpus takes many
times its size on disk, so the work is induced from few of them:

1. Every string of ``length`` bytes has an anchor: its smallest ``ANCHOR``-byte
   substring by hash.  Neighbouring strings mostly share one, and a run of them
   with one anchor is a block.  Equal strings have equal anchors at equal places.
2. Blocks are sorted by anchor and content over all documents.  A block that an
   earlier document has whole is a repeat throughout; one whose anchor stands
   nowhere else with other surroundings is settled too.
3. For the others, the suffixes at the anchors are sorted, with the lengths of
   the prefixes that neighbours share.  The suffixes one byte further left are
   then in order of that byte and of the rank just found, and their common
   prefixes follow as one more than the least in between.  Repeating this
   induces the order of every suffix of the blocks, and with it the equal strings.

Documents are kept in chunk files in the shared folder.  Blocks travel through
Spark's shuffle, which sorts on disk, in packed arrays split by anchor; equal
blocks of a chunk travel once, so a passage that every document has costs one
entry per chunk.

Null texts count as empty.  Rows that repeat a doc_id don't erase each other.
Null ids come after all others.  Texts under ``length`` bytes lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.files import whole_file
from inspectra.llm.texts import arrow_schema, texts_of
from inspectra.session import materialize, new_output_dir

ANCHOR = 16
CHUNK_BYTES = 3 << 20
PLACE_BITS = 19
SLICE_BYTES = (1 << PLACE_BITS) - 256
#: Text whose blocks share a bucket, about; a bucket is compared in one task.
BUCKET_BYTES = 64_000_000
BASE = 0x9E3779B97F4A7C15 | 1
LAST_ID = (1 << 63) - 1

# What becomes of a block.
KEEP, REPEAT, COMPARE = 0, 1, 2


class Blocks(NamedTuple):
    """Runs of strings with one anchor: their first and last string's starts, the anchor's place and two hashes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    content: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, and a number for each byte value."""
    run = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(SLICE_BYTES + 255, base, np.uint64)]), dtype=np.uint64)
    return run(BASE), run(pow(BASE, -1, 1 << 64)), mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def slice_blocks(data: np.ndarray, ends: np.ndarray, length: int) -> Blocks:
    """The blocks of up to ``SLICE_BYTES`` bytes; ``ends`` gives each byte's document end."""
    up, down, of_byte = powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(of_byte[data] * up[: len(data)], dtype=np.uint64)])
    grams = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    # The place in the low bits makes the leftmost of equal substrings the smallest.
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, span, wide = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - ANCHOR + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & low).astype(np.int64)
    anchor[np.arange(len(anchor)) + length > ends[: len(anchor)]] = -1
    edges = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, [len(anchor)]])
    first, last, anchor = edges[:-1], edges[1:] - 1, anchor[edges[:-1]]
    inside = anchor >= 0
    first, last, anchor = first[inside], last[inside], anchor[inside]
    content = (sums[last + length] - sums[first]) * down[first] + (anchor - first).astype(np.uint64) * np.uint64(BASE)
    # An anchor is the least hash around it: mixed again, keys fill the buckets evenly.
    return Blocks(first, last, anchor, mixed(grams[anchor]), mixed(content))


def find_blocks(data: np.ndarray, sizes: np.ndarray, length: int) -> Blocks:
    """The blocks of documents laid end to end; documents too long for a slice are cut with an overlap."""
    ends, found, at = np.cumsum(sizes), [], 0
    while at < len(data):
        stop = min(len(data), at + SLICE_BYTES)
        if stop < len(data):
            whole = ends[np.searchsorted(ends, stop, side="right") - 1] if ends[0] <= stop else 0
            stop = int(whole) if whole > at else stop
        if stop - at >= length:
            here = slice(np.searchsorted(ends, at, side="right"), np.searchsorted(ends, stop, side="left") + 1)
            own = np.diff(np.concatenate([[at], np.minimum(ends[here], stop)]))
            b = slice_blocks(data[at:stop], np.repeat(np.cumsum(own), own), length)
            found.append(Blocks(b.first + at, b.last + at, b.anchor + at, b.key, b.content))
        cut = stop < len(data) and ends[np.searchsorted(ends, stop, side="left")] != stop
        at = stop - (length - 1) if cut else stop
    return Blocks(*(np.concatenate(c) for c in zip(*found))) if found else Blocks(*(np.zeros(0, t) for t in "qqqQQ"))


class Chunk:
    """Documents of one chunk file with their blocks; equal blocks are one entry, held by the smallest doc_id."""

    def __init__(self, table: pa.Table, length: int):
        self.ids = np.array([LAST_ID if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
        texts = table["text"].to_pylist()
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.blocks = b = find_blocks(self.data, self.sizes, length)
        self.owner = self.ids[np.searchsorted(np.cumsum(self.sizes), b.first, side="right")]
        order = np.lexsort((self.owner, b.content, b.key))
        new = np.ones(len(order), bool)
        new[1:] = (b.key[order][1:] != b.key[order][:-1]) | (b.content[order][1:] != b.content[order][:-1])
        self.entries = order[new]  # by key
        self.entry_of = np.empty(len(order), np.int64)
        self.entry_of[order] = np.cumsum(new) - 1


def bucket_slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets that sorted keys fall into, by their high bits."""
    cuts = [0, *np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)).tolist(), len(keys)]
    return ((b, slice(i, j)) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i)


def judge_blocks(key: np.ndarray, content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """What becomes of each entry, given all entries of its anchor."""
    order = np.lexsort((doc, content, key))
    k, c, d = key[order], content[order], doc[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new_block = new_key | np.concatenate([[True], c[1:] != c[:-1]])
    holder = d[np.flatnonzero(new_block)][np.cumsum(new_block) - 1]
    variants = np.add.reduceat(new_block.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
    out = np.empty(len(order), np.uint8)
    out[order] = np.where(holder < d, REPEAT, np.where(variants > 1, COMPARE, KEEP))
    return out


class RangeLeast:
    """Least values of ranges of an array."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, step = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Of each range from ``first`` to ``last``, both included."""
        out, level = np.empty(len(first), np.int64), np.frexp(last - first + 1)[1] - 1
        for n in np.unique(level):
            those = level == n
            out[those] = np.minimum(self.rows[n][first[those]], self.rows[n][last[those] - (1 << n) + 1])
        return out


def induced_repeats(key: np.ndarray, around: np.ndarray, first: np.ndarray, last: np.ndarray, doc: np.ndarray,
                    length: int) -> np.ndarray:
    """For each block, a bit per string that an earlier document's block has too.

    ``around`` holds the bytes from ``length`` - ANCHOR before the anchor to
    ``length`` after its start; ``first`` and ``last`` are the strings' starts there.
    """
    n, left = len(key), length - ANCHOR
    flags, group = np.zeros(n, np.uint64), np.unique(key, return_inverse=True)[1]
    suffix = np.zeros((n, -(-length // 8) * 8), np.uint8)
    suffix[:, :length] = around[:, left:]
    order = np.lexsort((*suffix.view(">u8").T[::-1], group))
    differs = suffix[order[1:], :length] != suffix[order[:-1], :length]
    common = np.concatenate([[-1], np.where(differs.any(axis=1), differs.argmax(axis=1), length)])
    common[1:][group[order[1:]] != group[order[:-1]]] = -1
    for place in range(left, -1, -1):
        valid = (first[order] <= place) & (place <= last[order])
        runs = np.flatnonzero(common < length)
        earliest = np.minimum.reduceat(np.where(valid, doc[order], LAST_ID), runs)[np.cumsum(common < length) - 1]
        flags[order[valid & (earliest < doc[order])]] |= np.uint64(1 << place)
        if place:
            byte = around[order, place - 1].astype(np.int64) + 256 * group[order]
            ranks = np.argsort(byte, kind="stable")
            same = byte[ranks[1:]] == byte[ranks[:-1]]
            induced = np.full(n, -1)
            induced[1:] = np.where(group[order][ranks[1:]] == group[order][ranks[:-1]], 0, -1)
            induced[1:][same] = 1 + RangeLeast(common)(ranks[:-1][same] + 1, ranks[1:][same])
            order, common = order[ranks], induced
    return flags


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, kept, removed): the bytes that stay, and the removed runs as (start, end), ends exclusive."""
    if not 2 * ANCHOR <= length <= 64 + ANCHOR - 1:
        raise ValueError("length must be from 32 to 79 bytes")
    spark, left = docs.sparkSession, length - ANCHOR
    folder = new_output_dir(spark, "text-chunks")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    sent, answer = "chunk string, bucket int, keys binary, contents binary, docs binary", "chunk string, bucket int, answers binary"
    asked = "chunk string, bucket int, keys binary, around binary, first binary, last binary, docs binary"
    result = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    schemas = {s: arrow_schema(s) for s in (sent, answer, asked, result)}

    def rows(kind: str, found: list[tuple]) -> pa.Table:
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*found), schemas[kind])] if found else
                        [pa.array([], f.type) for f in schemas[kind]], schema=schemas[kind])

    def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, size, n = TaskContext.get().partitionId(), [], 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            table, name = pa.Table.from_batches(held), f"{task:06d}-{n:06d}.parquet"
            with whole_file(folder, name) as out:
                pq.write_table(table, out, compression="zstd")
            chunk = Chunk(table, length)
            key, content, doc = chunk.blocks.key[chunk.entries], chunk.blocks.content[chunk.entries], chunk.owner[chunk.entries]
            found = [(name, b, key[s].tobytes(), content[s].tobytes(), doc[s].tobytes()) for b, s in bucket_slices(key, buckets)]
            # A chunk without blocks still has documents to return.
            yield from rows(sent, found or [(name, 0, b"", b"", b"")]).to_batches()

        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            at = 0
            while at < batch.num_rows:
                before = sizes[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES - size, side="right")))
                held.append(batch.slice(at, stop - at))
                size, at = size + int(sizes[stop - 1] - before), stop
                if size >= CHUNK_BYTES or at < batch.num_rows:
                    yield from close()
                    held, size, n = [], 0, n + 1
        if held:
            yield from close()

    def joined(table: pa.Table, name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), dtype)

    def answers(table: pa.Table, values: np.ndarray) -> pa.Table:
        cuts = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])[:-1]
        return rows(answer, [(c, b, v.tobytes()) for c, b, v in zip(
            table["chunk"].to_pylist(), table["bucket"].to_pylist(), np.split(values, cuts))])

    def judge(table: pa.Table) -> pa.Table:
        key = joined(table, "keys", "<u8")
        return answers(table, judge_blocks(key, joined(table, "contents", "<u8"), joined(table, "docs", "<i8"))
                       if len(key) else np.zeros(0, np.uint8))

    def opened(table: pa.Table) -> tuple[str, Chunk, np.ndarray]:
        """The chunk that answers are for, and the answers to its entries in order."""
        name, (store, root) = table["chunk"][0].as_py(), fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{root}/{name}") as file:
            return name, Chunk(pq.read_table(file), length), joined(table.sort_by("bucket"), "answers", "u1")

    def ask(table: pa.Table) -> pa.Table:
        name, chunk, fate = opened(table)
        b, those = chunk.blocks, chunk.entries[fate == COMPARE]
        data = np.concatenate([np.zeros(left, np.uint8), chunk.data, np.zeros(length, np.uint8)])
        found = []
        for bucket, s in bucket_slices(b.key[those], buckets):
            e = those[s]
            columns = np.arange(left + length)
            around = data[b.anchor[e][:, None] + columns]
            first, last = b.first[e] - b.anchor[e] + left, b.last[e] - b.anchor[e] + left
            around[(columns < first[:, None]) | (columns >= last[:, None] + length)] = 0
            found.append((name, bucket, b.key[e].tobytes(), around.tobytes(), first.astype("u1").tobytes(),
                          last.astype("u1").tobytes(), chunk.owner[e].tobytes()))
        return rows(asked, found)

    def compare(table: pa.Table) -> pa.Table:
        key = joined(table, "keys", "<u8")
        return answers(table, induced_repeats(
            key, joined(table, "around", "u1").reshape(len(key), -1), joined(table, "first", "u1"), joined(table, "last", "u1"),
            joined(table, "docs", "<i8"), length))

    def remove(table: pa.Table) -> pa.Table:
        coarse = table.filter(pa.compute.equal(table["fine"], False))
        _, chunk, fate = opened(coarse)
        b, flags = chunk.blocks, np.zeros(len(fate), np.uint64)
        flags[fate == COMPARE] = joined(table.filter(table["fine"]).sort_by("bucket"), "answers", "<u8")
        change = np.zeros(len(chunk.data) + length + 1, np.int32)
        # Of equal blocks in a chunk, those of later documents repeat the holder's.
        whole = (fate[chunk.entry_of] == REPEAT) | (chunk.owner > chunk.owner[chunk.entries][chunk.entry_of])
        np.add.at(change, b.first[whole], 1)
        np.add.at(change, b.last[whole] + length, -1)
        partly = np.flatnonzero(~whole & (flags[chunk.entry_of] > 0))
        own = flags[chunk.entry_of[partly]]
        for place in range(left + 1):
            starts = b.anchor[partly[own >> np.uint64(place) & np.uint64(1) == 1]] + place - left
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
        gone = np.cumsum(change, dtype=np.int32)[: len(chunk.data)] > 0
        found, at = [], 0
        for doc_id, size in zip(chunk.ids.tolist(), chunk.sizes.tolist()):
            own = gone[at : at + size]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
            found.append((None if doc_id == LAST_ID else doc_id, size, chunk.data[at : at + size][~own].tobytes(),
                          [{"start": i, "end": j} for i, j in edges.reshape(-1, 2).tolist()]))
            at += size
        return rows(result, found)

    texts = texts_of(docs).withColumn("text", F.col("text").cast("binary"))
    fates = materialize(texts.mapInArrow(write_chunks, sent).repartition(buckets, "bucket").groupBy("bucket").applyInArrow(judge, answer),
                        "block-fates")
    # Answers are small and the chunks behind them are not, so the number of tasks follows the chunks.
    chunks = max(1, fates.select("chunk").distinct().count())
    fine = fates.repartition(chunks, "chunk").groupBy("chunk").applyInArrow(ask, asked).repartition(
        buckets, "bucket").groupBy("bucket").applyInArrow(compare, answer)
    both = fates.withColumn("fine", F.lit(False)).union(fine.withColumn("fine", F.lit(True)))
    return both.repartition(chunks, "chunk").groupBy("chunk").applyInArrow(remove, result)
