"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Word and word-pair counts of the training documents are summed over the whole
corpus and quantised to logarithmic levels.  The filter stores a pair (n-gram,
level) for every level up to the n-gram's own; a worker reads a count back by
probing levels upward until one is missing.  A word's probability mixes its
pair count with its single count (Dirichlet smoothing).

Beside that, every document gets an exact unigram score.  Counts of the
commonest words, a table of bounded size, are broadcast; the remaining words of
each document meet their counts in a join.

Words are keyed by 64-bit hashes.  The filter takes ``bits_per_entry`` for every
entry, so false counts are as rare in a large corpus as in a small one.  It is
stored by hash ranges of at most ``filter_megabytes``; a worker holds one range at
a time and looks up a portion of its documents in each in turn.

Null texts count as empty: the end token alone.  Repeated rows are scored alike.
Without training documents every count is zero and the filter is empty.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.texts import arrow_schema, record_batch, texts_of
from inspectra.session import materialize, new_output_dir

END = xxhash.xxh64_intdigest(b"\n")  # no word holds white space
MIXER = np.uint64(0x9E3779B97F4A7C15)
PROBES, LEVEL_BASE, MAX_LEVELS = 3, 1.5, 64
CHUNK_TOKENS = 1 << 20
#: Groups of documents that share one reading of the filter's ranges, if there are several.
PORTION = 16


class Hashes(dict):
    """Words' hashes; those met lately are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        key = self[word] = xxhash.xxh64_intdigest(word)
        return key

    def of(self, text: bytes) -> np.ndarray:
        """The text's words and the end token."""
        return np.array([*map(self.__getitem__, text.lower().split()), END], np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * MIXER
    return keys ^ (keys >> np.uint64(29))


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A key for each word with the one before it; the first follows the end token."""
    before = np.concatenate([np.array([END], np.uint64), words[:-1]])
    return mixed(before * MIXER + words)


def held_out(doc_id: int | None, folds: int = 10) -> bool:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == 0


def count_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Partial counts of the training documents: (kind, bucket, keys, counts), packed arrays split by hash."""
    schema = "kind int, bucket int, keys binary, counts binary"
    arrow = arrow_schema(schema)

    def packed(kind: int, parts: list[np.ndarray]) -> Iterator[tuple]:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        # Sorted by the high bits, so each bucket is one slice.
        cuts = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
        for bucket, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts.astype("<u4"), cuts))):
            if len(k):
                yield kind, bucket, k.tobytes(), c.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, words, held = Hashes(), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not held_out(doc_id):
                    words.append(hashes.of(text.as_py()))
                    held += len(words[-1])
                if held > CHUNK_TOKENS:
                    yield record_batch([*packed(0, words), *packed(1, [pair_keys(w) for w in words])], arrow)
                    words, held = [], 0
        if words:
            yield record_batch([*packed(0, words), *packed(1, [pair_keys(w) for w in words])], arrow)

    return _bytes(docs).mapInArrow(run, schema)


def _bytes(docs: DataFrame) -> DataFrame:
    return texts_of(docs).withColumn("text", F.col("text").cast("binary"))


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def positions(keys: np.ndarray, level: np.ndarray | int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    seed = np.atleast_1d(np.asarray(level, np.uint64)) * np.uint64(PROBES) + np.uint64(probe + 1)
    return mixed(keys + seed * np.uint64(0xD6E8FEB86659FD93)) % np.asarray(bits, np.uint64)


def filter_segment(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> bytes:
    """The bits of one bucket's n-grams, each entered at every level up to its own."""
    levels = 1 + np.floor(np.log(counts) / math.log(LEVEL_BASE) + 1e-9).astype(int)
    size = max(8, int(levels.sum()) * bits_per_entry // 8 + 1)
    bits = np.zeros(8 * size, bool)
    for level in range(int(levels.max(initial=0))):
        those = keys[levels > level]
        for probe in range(PROBES):
            bits[positions(those, level, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


class CountFilter:
    """Quantised counts by repeated membership probes; segments split the keys by their high bits."""

    def __init__(self, places: dict[int, tuple[int, int]], data: np.ndarray, buckets: int):
        """``places`` gives where in ``data`` a bucket's segment starts, and its bytes; n-grams of other buckets count zero."""
        own = np.array([places.get(b, (0, 0)) for b in range(buckets)], np.uint64) * np.uint64(8)
        self.starts, self.bits, self.data = own[:, 0], own[:, 1], data
        self.edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.edges, keys, side="right")
        out, alive = np.zeros(len(keys)), np.flatnonzero(self.bits[segment])
        for level in range(MAX_LEVELS):
            for probe in range(PROBES):
                s = segment[alive]
                at = self.starts[s] + positions(keys[alive], level, probe, self.bits[s])
                alive = alive[(self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(alive):
                break
            out[alive] = 1 if level == 0 else (LEVEL_BASE**level + LEVEL_BASE ** (level + 1)) / 2
        return out


def hash_ranges(sizes: list[int], most: int) -> list[range]:
    """Runs of buckets that have at most ``most`` bytes together, or are one bucket."""
    runs, first, held = [], 0, 0
    for bucket, size in enumerate(sizes):
        if bucket > first and held + size > most:
            runs.append(range(first, bucket))
            first, held = bucket, 0
        held += size
    return [*runs, range(first, len(sizes))]


class StoredFilters:
    """The filters of words and of word pairs, in a file for each hash range; one file at a time is in memory."""

    def __init__(self, folder: str, places: list[tuple[dict, dict]], buckets: int):
        self.folder, self.places, self.buckets = folder, places, buckets
        self.held: tuple[int | None, list[CountFilter]] = None, []

    def _range(self, n: int) -> list[CountFilter]:
        if self.held[0] != n:
            self.held = None, []  # frees the last range before the next is read
            store, root = fs.FileSystem.from_uri(self.folder)
            with store.open_input_file(f"{root}/{n:06d}") as file:
                data = np.frombuffer(file.read_buffer(), np.uint8)
            self.held = n, [CountFilter(p, data, self.buckets) for p in self.places[n]]
        return self.held[1]

    def counts(self, asked: list[tuple[np.ndarray, np.ndarray]]) -> list[list[np.ndarray]]:
        """The counts of each group's (words, word pairs)."""
        out = [[np.zeros(len(k)) for k in keys] for keys in asked]
        for n in range(len(self.places)):
            for keys, sums in zip(asked, out):
                for held, k, found in zip(self._range(n), keys, sums):
                    found += held.counts(k)
        return out


def store_filters(tables: DataFrame, buckets: int, most: int) -> StoredFilters:
    """Writes the segments (kind, bucket, bits) to the shared folder, by hash ranges of at most ``most`` bytes."""
    spark, sizes = tables.sparkSession, [0] * buckets
    for bucket, size in tables.groupBy("bucket").agg(F.sum(F.length("bits"))).collect():
        sizes[bucket] = size
    folder, places = new_output_dir(spark, "ngram-filters"), []
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    for n, run in enumerate(hash_ranges(sizes, most)):
        found, at = ({}, {}), 0
        with store.open_output_stream(f"{root}/{n:06d}") as out:
            for kind, bucket, bits in tables.where(F.col("bucket").between(run.start, run.stop - 1)).select(
                    "kind", "bucket", "bits").toLocalIterator():
                out.write(bytes(bits))
                found[kind][bucket] = at, len(bits)
                at += len(bits)
        places.append(found)
    return StoredFilters(folder, places, buckets)


def word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of documents in groups, so that numpy works on many documents at once."""
    hashes, ids, words, held = Hashes(), [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            words.append(hashes.of(text.as_py()))
            held += len(words[-1])
            if held >= CHUNK_TOKENS // 8:
                yield ids, words
                ids, words, held = [], [], 0
    if ids:
        yield ids, words


def _least_common(words: DataFrame, most: int) -> int:
    """The lowest count from which on there are at most ``most`` words."""
    # One row per distinct count: far fewer than words, and summed before they reach one task.
    tally = words.groupBy("count").agg(F.count("*").alias("n")).select("count", F.sum("n").over(Window.orderBy(F.desc("count"))).alias("n"))
    fits, any_count = tally.agg(F.min(F.when(F.col("n") <= most, F.col("count"))), F.max("count")).first()
    return fits if fits is not None else (any_count or 0) + 1


def score_texts(docs: DataFrame, filter_megabytes: int = 96, bits_per_entry: int = 10, common_words: int = 300_000,
                smoothing: float = 20.0) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), scores as log10 probabilities of the text."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def summed(table: pa.Table) -> pa.Table:
        kind, bucket = table["kind"][0].as_py(), table["bucket"][0].as_py()
        keys, counts = _joined(table["keys"], "<u8"), _joined(table["counts"], "<u4")
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts[order].astype(np.int64), first)
        exact = kind == 0
        return pa.table({
            "kind": pa.array([kind], pa.int32()), "bucket": pa.array([bucket], pa.int32()),
            "bits": [filter_segment(keys, counts, bits_per_entry)],
            "words": pa.array([keys.view(np.int64) if exact else []], pa.list_(pa.int64())),
            "counts": pa.array([counts if exact else []], pa.list_(pa.int64()))})

    tables = materialize(count_ngrams(docs, buckets).groupBy("kind", "bucket").applyInArrow(
        summed, "kind int, bucket int, bits binary, words array<long>, counts array<long>"), "ngram-counts")
    words = tables.where("kind = 0").select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        F.col("w.words").alias("key"), F.col("w.counts").alias("count"))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("count") >= _least_common(words, common_words)).toArrow().sort_by("key")
    model = spark.sparkContext.broadcast((
        common["key"].to_numpy(), common["count"].to_numpy(), store_filters(tables, buckets, filter_megabytes * 1_000_000)))
    del common
    schema = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
              "rare array<long>")
    arrow, spread = arrow_schema(schema), total + 0.1 * (distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, filters = model.value
        counts, row = np.append(counts, 0), TaskContext.get().partitionId() << 40
        for portion in batched(word_groups(batches), 1 if len(filters.places) == 1 else PORTION):
            uniques = [np.unique(np.concatenate(group), return_inverse=True) for _, group in portion]
            found = filters.counts([(unique, np.concatenate([pair_keys(g) for g in group]))
                                    for (_, group), (unique, _) in zip(portion, uniques)])
            for (ids, group), (unique, back), (single, paired) in zip(portion, uniques, found):
                sizes = [len(g) for g in group]
                tokens, doc = unique[back], np.repeat(np.arange(len(group)), sizes)
                signed = unique.view(np.int64)
                place = np.searchsorted(keys, signed)
                is_common = np.append(keys, 0)[place] == signed
                is_common &= place < len(keys)
                exact = np.where(is_common, counts[np.minimum(place, len(keys))], 0)
                base = np.where(is_common, np.log10((exact + 0.1) / spread), 0)
                add = lambda x: np.bincount(doc, x, len(group))
                own = single[back]
                context = np.concatenate([[0], own[:-1]])
                context[np.cumsum([0, *sizes[:-1]])] = single[np.searchsorted(unique, np.uint64(END))]  # a text follows an end token
                p = (paired + smoothing * (own + 0.1) / spread) / (context + smoothing)
                known, based, score = add(is_common[back]), add(base[back]), add(np.log10(np.minimum(p, 1)))
                rare = [[] for _ in group]
                lone = np.flatnonzero(~is_common[back])
                for d, key in zip(doc[lone].tolist(), tokens[lone].view(np.int64).tolist()):
                    rare[d].append(key)
                yield record_batch([
                    (row + i, ids[i], held_out(ids[i]), sizes[i], int(known[i]), float(based[i]), float(score[i]), rare[i])
                    for i in range(len(group))], arrow)
                row += len(group)

    scored = materialize(_bytes(docs).mapInArrow(run, schema), "text-scores")
    rest = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(F.log10((F.coalesce("count", F.lit(0)) + 0.1) / F.lit(float(spread)))).alias("more_score"))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score")
