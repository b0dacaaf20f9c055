"""Ranks all documents for each of a set of query items, by an exact dual-tree search.

A document's score for an item sums, over the item's terms, the term's weight
(rarer terms weigh more) times its impact in the document (more occurrences
count more, in long documents less).  All of it is integer arithmetic.

Documents reach a task as the counts of the items' terms.  The task arranges
them in a hierarchy whose nodes hold, for each term, the greatest impact below;
the items form another one, whose nodes hold the terms below.  No pair of an
item and a document under two nodes can score more than the nodes' product.  If
that is under the weakest k-th score that the items have so far, the whole batch
of pairs is left out.  The best of all tasks are then ranked together.

Items are searched in blocks of bounded size; only a block's terms and weights
are sent to tasks.  Rows that share an item_id are one item with the terms of
all of them.  Items without terms, null texts included, get no rows; neither do
scores of zero.  Documents with equal scores are ranked by ascending doc_id, a
null one first; rows that repeat a doc_id are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.texts import arrow_schema, map_texts, record_batch
from inspectra.session import materialize

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: For UTF-8 bytes: letters in lower case, digits and all of other scripts stay; the rest parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

DOCS_PER_LEAF, ITEMS_PER_LEAF, FANOUT = 32, 4, 8
#: What a task holds at once: term counts, and numbers in the lowest level of its hierarchy.
MAX_COUNTS, MAX_NODE_VALUES = 2_000_000, 16_000_000

COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


def terms_of(text: Column) -> Column:
    """The distinct terms of a text."""
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(low, F.lit(TERM), 0))


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of every document with a term; ``terms`` are those that have a number."""
    def counted(doc_id: int | None, text: bytes) -> list[tuple]:
        words = text.translate(TERM_BYTES).split()
        if not words:
            return []
        known = np.fromiter((n for n in map(numbers.get, words) if n is not None), np.int32)
        return [(doc_id, len(words), *np.unique(known, return_counts=True))]

    return map_texts(docs, counted, COUNTS, as_bytes=True)


@dataclass
class Node:
    """Items or documents ``first`` to ``last`` (exclusive); a leaf has no children."""

    first: int
    last: int
    children: list[Node]
    terms: np.ndarray | None = None  # of items
    matrix: np.ndarray | None = None  # of items in a leaf: the weights of ``terms`` by item
    level: int = 0
    place: int = 0


def grouped(nodes: list[Node]) -> Node:
    """One root over the nodes, each level having ``FANOUT`` times fewer."""
    level = 0
    while len(nodes) > 1 or level == 0:
        level += 1
        parts = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        nodes = [Node(p[0].first, p[-1].last, p, level=level, place=i) for i, p in enumerate(parts)]
    return nodes[0]


class Items:
    """The items of a block, in a hierarchy, with their best documents so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int):
        self.k, self.weights = k, weights
        # Items with the same common terms, such as those of one language, come together.
        self.order = sorted(range(len(items)), key=lambda i: sorted(zip(weights[items[i]], items[i]))[:3])
        leaves = []
        for first in range(0, len(items), ITEMS_PER_LEAF):
            group = [items[i] for i in self.order[first : first + ITEMS_PER_LEAF]]
            terms = np.unique(np.concatenate(group))
            matrix = np.stack([np.where(np.isin(terms, own), weights[terms], 0.0) for own in group])
            leaves.append(Node(first, first + len(group), [], terms, matrix, place=len(leaves)))
        self.root = grouped(leaves)
        self._join_terms(self.root)
        self.scores = [np.zeros(0)] * len(items)
        self.ids = [np.zeros(0, np.int64)] * len(items)
        self.weakest = np.ones(len(items))  # the least score that can still enter an item's best k

    def _join_terms(self, node: Node) -> np.ndarray:
        if node.terms is None:
            node.terms = np.unique(np.concatenate([self._join_terms(c) for c in node.children]))
        return node.terms

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take documents into the best of the items from ``first`` on; ``scores`` has a row per item."""
        good = scores >= self.weakest[first : first + len(scores), None]
        for row in np.flatnonzero(good.any(axis=1)):
            item = first + row
            all_scores = np.concatenate([self.scores[item], scores[row, good[row]]])
            all_ids = np.concatenate([self.ids[item], ids[good[row]]])
            best = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[item], self.ids[item] = all_scores[best], all_ids[best]
            if len(best) == self.k:
                self.weakest[item] = all_scores[best[-1]]


class Documents:
    """Some documents in a hierarchy that holds the greatest impact of each term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        doc = np.repeat(np.arange(len(ids)), sizes)
        # Documents with the same commonest term, such as those of one language, come together, the short ones first.
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        top = np.flatnonzero(impacts == np.repeat(np.maximum.reduceat(impacts, starts), sizes))
        top = top[np.unique(doc[top], return_index=True)[1]]
        order = np.lexsort((sizes, terms[top]))
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        self.ids = ids[order]
        place = rank[doc]
        leaf = place // DOCS_PER_LEAF
        by_leaf = np.lexsort((terms, leaf))
        self.terms, self.impacts, self.places = terms[by_leaf], impacts[by_leaf], place[by_leaf]
        n = -(-len(ids) // DOCS_PER_LEAF)
        self.cuts = np.searchsorted(leaf[by_leaf], np.arange(n + 1))
        key = leaf[by_leaf] * n_terms + self.terms
        firsts = np.flatnonzero(np.diff(key, prepend=-1))
        lowest = np.zeros(n * n_terms, np.float32)  # impacts are integers up to a million: exact
        lowest[key[firsts]] = np.maximum.reduceat(self.impacts, firsts)
        self.maxima = [lowest.reshape(n, -1)]
        self.root = grouped([Node(i * DOCS_PER_LEAF, min(len(ids), (i + 1) * DOCS_PER_LEAF), [], place=i) for i in range(n)])
        while len(self.maxima) <= self.root.level:
            below = self.maxima[-1]
            self.maxima.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT)))

    def bounds(self, nodes: list[Node], terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The most that a document under each of these neighbours can score for all the terms."""
        values = self.maxima[nodes[0].level][nodes[0].place : nodes[-1].place + 1]
        return values[:, terms].astype(np.float64) @ weights[terms]

    def scores(self, leaf: Node, items: Node) -> np.ndarray:
        """The exact scores of a leaf's documents, a row per item."""
        a, b = self.cuts[leaf.place], self.cuts[leaf.place + 1]
        at = np.minimum(np.searchsorted(items.terms, self.terms[a:b]), len(items.terms) - 1)
        same = items.terms[at] == self.terms[a:b]
        block = np.zeros((len(items.terms), leaf.last - leaf.first))
        block[at[same], self.places[a:b][same] - leaf.first] = self.impacts[a:b][same]
        return items.matrix @ block  # sums of integers below 2**53: exact


def search(items: Items, docs: Documents) -> int:
    """Take the documents into the items' best; returns how many pairs of leaves were scored."""
    scored, waiting = 0, [(items.root, docs.root, np.inf)]
    while waiting:
        queries, node, bound = waiting.pop()
        if bound < items.weakest[queries.first : queries.last].min():
            continue
        if node.children and node.level >= queries.level:
            bounds = docs.bounds(node.children, queries.terms, items.weights)
            # The most promising comes last and is taken first.
            waiting += [(queries, node.children[i], bounds[i]) for i in np.argsort(bounds)]
        elif queries.children:
            waiting += [(c, node, docs.bounds([node], c.terms, items.weights)[0]) for c in queries.children]
        else:
            items.offer(queries.first, docs.scores(node, queries), docs.ids[node.first : node.last])
            scored += 1
    return scored


def _best_of_task(counts: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> DataFrame:
    arrow = arrow_schema(FOUND)
    most_docs = max(DOCS_PER_LEAF, DOCS_PER_LEAF * (MAX_NODE_VALUES // len(weights)))

    def documents(parts: list[tuple]) -> Documents:
        ids, length, sizes, terms, tf = (np.concatenate(p) for p in zip(*parts))
        m = np.repeat(10 + 90 * length * n_docs // all_terms, sizes)
        return Documents(ids, sizes, terms, 1_000_000_000 * tf // (1000 * tf + 8 * m), len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, parts, held, rows = Items(items, weights, k), [], 0, 0
        for whole in batches:
            for first in range(0, whole.num_rows, most_docs):
                batch = whole.slice(first, most_docs)
                terms, tf = batch.column(2), batch.column(3)
                if rows and (rows + batch.num_rows > most_docs or held > MAX_COUNTS):
                    search(best, documents(parts))
                    parts, held, rows = [], 0, 0
                parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                              np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy().astype(np.int64),
                              tf.flatten().to_numpy().astype(np.int64)))
                held, rows = held + len(parts[-1][3]), rows + batch.num_rows
        if rows:
            search(best, documents(parts))
        for place, item in enumerate(best.order):
            if len(best.ids[place]):
                found = [(item, int(i), int(s)) for i, s in zip(best.ids[place], best.scores[place])]
                yield record_batch(found, arrow)

    return counts.mapInArrow(run, FOUND)


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[object, list[str]]]]:
    """(item_id, terms) of the items, in blocks of about ``block_chars`` characters."""
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    terms = items.select("item_id", F.explode(terms_of(F.col("text"))).alias("term"))
    for n in range(blocks):
        block = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n)
        found = block.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")).collect()
        if found:
            yield [tuple(r) for r in found]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 16_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item, from rank 1."""
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    no_id = -(1 << 63)
    ranked = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in _blocks(items, block_chars):
        numbers = {t: i for i, t in enumerate(sorted({t.encode() for _, terms in block for t in terms}))}
        counts = materialize(term_counts(docs, numbers), "term-counts")
        n_docs, all_terms = counts.agg(F.count("n_terms"), F.sum("n_terms")).first()
        if not n_docs:
            continue
        holding = np.zeros(len(numbers))
        for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the block
            holding[r["term"]] = r["count"]
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1)))
        known = counts.where(F.size("terms") > 0).withColumn("doc_id", F.coalesce("doc_id", F.lit(no_id)))
        found = _best_of_task(known, [np.array([numbers[t.encode()] for t in terms]) for _, terms in block],
                              weights, n_docs, all_terms, k)
        best = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {id_type}")
        block_ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "item")
        ranked = ranked.unionByName(materialize(block_ranked.select(
            "item_id", "rank", F.when(F.col("doc_id") != no_id, F.col("doc_id")).alias("doc_id"), "score"), "ranked"))
    return ranked
