"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles.  Two fingerprints that differ in at most three bits
differ in at most three of their eight bytes, so they share at least five
bytes at the same places.  The inverted index lists fingerprints by bytes and
places; pairs that meet in a list have their shared bytes counted, those under
the guaranteed five are dropped, and the rest are verified bit by bit.

Lists by single bytes would each hold 1/256 of all fingerprints.  The lists
here take four places together: the 14 sets of four places whose numbers XOR to
zero.  Any five places hold exactly one of these sets, so each pair that passes
the count meets in a list, and a list is 1/2^32 of the fingerprints.

Equal fingerprints are one node from the start, however many documents share
them.  A fingerprint has at most 43,744 others within three bits, so dense
groups can't grow quadratically.

Null texts count as empty: fingerprint zero, linked like any other.  Rows that
repeat a doc_id each keep their own fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.llm.components import connected_components
from inspectra.llm.texts import map_texts
from inspectra.session import materialize

PLACES = 8
LISTS = [s for s in combinations(range(PLACES), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit number."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space alone
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - k].tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[k - 1 :] - 1).tolist())]
    bytes_ = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, PLACES)
    ones = np.concatenate([np.bincount(bytes_[:, i], minlength=256) @ BYTE_BITS for i in range(PLACES)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def shared_bytes(difference: Column) -> Column:
    """At how many of the eight places two fingerprints with this XOR agree."""
    return sum((F.when(F.shiftrightunsigned(difference, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0)
                for i in range(1, PLACES)), F.when(difference.bitwiseAND(F.lit(255)) == 0, 1).otherwise(0))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Distinct pairs (a, b), a < b, of a column of distinct fingerprints that differ in at most ``max_bits`` <= 3 bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees pairs of up to three differing bits")
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))
    keys = [(F.lit(n << 32).cast("long") + sum((F.shiftleft(byte(i), 8 * k) for k, i in enumerate(places[1:], 1)), byte(places[0])))
            for n, places in enumerate(LISTS)]
    index = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    left, right = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    met = (left["key"] == right["key"]) & (F.col("a") < F.col("b"))
    return left.join(right, met & (shared_bytes(difference) >= PLACES - max_bits) & (F.bit_count(difference) <= max_bits)).select(
        "a", "b").distinct()


def text_key(text: bytes) -> int:
    """The same number as Spark's xxhash64 of the text."""
    key = xxhash.xxh64_intdigest(text, 42)
    return key - (key >> 63 << 64)


def linked_rows(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, text_key, root, component_id) of every row; each group of near duplicates has its own root."""
    prints = materialize(map_texts(docs, lambda doc_id, text: [(doc_id, fingerprint(text, shingle_words), text_key(text))],
                                   "doc_id long, fingerprint long, text_key long", as_bytes=True), "fingerprints")
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(close_pairs(groups.select("fingerprint"), max_bits))
    linked = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "text_key", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked through close fingerprints share the smallest doc_id."""
    return linked_rows(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    If several of its texts have this doc_id, or none has any, the text's hash decides; of rows that repeat both, one stays.
    """
    first = linked_rows(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min("doc_id").alias("_kept_id"), F.min("text_key").alias("_kept_key"))
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = keyed["doc_id"].eqNullSafe(first["_kept_id"]) & (keyed["_text_key"] == first["_kept_key"])
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
