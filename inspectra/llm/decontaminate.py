"""Benchmark items that leaked into documents, found despite small edits.

An item may differ from its copy by a budget of edits.  Cut into one piece more
than the budget, it leaves at least one piece untouched, whatever the edits
(pigeonhole).  An automaton over all pieces finds their exact places in one
pass over a text; around each place the whole item is verified with Myers'
bit-parallel edit distance.

Texts and items are compared in lower case, with everything but letters and
digits read as one space.  Null texts count as empty.  Items under
``min_chars`` compared characters (empty and null ones too) match nothing.
Items with equal texts all match; repeated rows of documents repeat results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.llm.texts import map_texts
from inspectra.session import materialize

OTHERS = re.compile(r"[\W_]+")


def compared(text: str | None) -> str:
    return OTHERS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """(offset, piece): the item cut into ``budget`` + 1 pieces of nearly one length."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_distance(item: str, text: str) -> int:
    """The fewest edits between the item and any part of ``text``, by Myers' bit vectors."""
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    ones, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = ones, 0, len(item)
    best = score
    for c in text:
        same = where.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rises, falls = down | (ones & ~(horizontal | up)), up & horizontal
        score += bool(rises & last) - bool(falls & last)
        best = min(best, score)
        rises, falls = (rises << 1) & ones, (falls << 1) & ones
        up, down = falls | (ones & ~(vertical | rises)), rises & vertical
    return best


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[object, str | None]], error_rate: float, min_chars: int):
        texts = [(item_id, compared(text)) for item_id, text in items]
        self.items = [(item_id, text, int(error_rate * len(text))) for item_id, text in texts if len(text) >= min_chars]
        self.automaton = None

    def _built(self) -> ahocorasick.Automaton:
        places = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                places[piece].append((n, offset))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, (len(piece), found))
        automaton.make_automaton()
        return automaton

    def __call__(self, text: str | None) -> Iterator[tuple[object, int]]:
        """(item_id, edits) of each item that the text contains within the item's budget."""
        text = compared(text)
        if not self.items or not text:
            return
        if self.automaton is None:  # built by each worker: it isn't sent
            self.automaton = self._built()
        starts = defaultdict(set)
        for end, (size, found) in self.automaton.iter(text):
            for n, offset in found:
                starts[n].add(end + 1 - size - offset)
        for n, places in starts.items():
            item_id, item, budget = self.items[n]
            best, clear = budget + 1, None
            for start in sorted(places):
                if clear is not None and start <= clear:
                    continue  # the last stretch verified holds every alignment of this piece
                if text.startswith(item, max(0, start)):
                    best = 0
                    break
                best = min(best, best_distance(item, text[max(0, start - budget) : start + len(item) + 3 * budget]))
                clear = start + budget
            if best <= budget:
                yield item_id, best


def item_blocks(items: DataFrame, block_chars: int = 4_000_000) -> Iterator[list[tuple[object, str | None]]]:
    """The items in blocks of about ``block_chars`` characters, so that what workers are sent stays bounded."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    for n in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n)
        yield [(r["item_id"], r["text"]) for r in block.select("item_id", "text").collect()]


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 30) -> DataFrame:
    """(doc_id, item_id, edits) of every item that a document contains with at most ``error_rate`` of its length in edits."""
    def matched(block: list) -> DataFrame:
        match = Matcher(block, error_rate, min_chars)
        return map_texts(docs, lambda doc_id, text: [(doc_id, *m) for m in match(text)],
                         f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, edits int")

    found = None
    for block in item_blocks(items):
        part = materialize(matched(block), "leaks") if found is not None else matched(block)
        found = part if found is None else found.unionByName(part)
    return found


def leaks(text: Column, block: list, error_rate: float = 0.05, min_chars: int = 30) -> Column:
    """Whether a text contains an item of the block."""
    match = Matcher(block, error_rate, min_chars)
    found: Callable[[pd.Series], pd.Series] = lambda texts: texts.map(lambda t: any(True for _ in match(t))).astype(bool)
    return F.pandas_udf(found, "boolean")(text)


def without_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 30) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    for block in item_blocks(items):
        docs = docs.where(~leaks(F.col("text"), block, error_rate, min_chars))
    return docs
