"""Document fingerprints whose difference reveals which paragraphs changed.

A text is the set of its paragraphs as 64-bit digests.  Paragraphs end with the
line; long ones are cut after the sentence that takes them past 120 characters.
Its fingerprint is an invertible Bloom lookup table: every digest is entered in
one cell of each of three tables, and a cell keeps the count, the XOR of its
digests and the XOR of their check hashes.  Subtracting the cells of another
version cancels all that both share.  A cell left with one digest gives it away;
taking this one out of its other cells frees more, until none is left (peeling).

A table can only give back as many digests as it has room for.  Digests are
therefore first dealt to parts, more of them for long texts, each with a table
of its own.  Where peeling gets stuck, the part is dealt to 4 new ones, which is
the same as a larger table, until all are recovered.

Everything is built from SQL functions.  Null texts count as empty: all cells
zero.  Two empty texts are alike.  Repeated paragraphs count once.  Repeated rows
each get a row, and all columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.session import materialize

PARAGRAPH = r"[^\n]{120}[^\n.!?]*[.!?]?|[^\n]+"
TABLES, CELLS = 3, 8  # a digest's cell in each table is given by three bits of its own
PLACE_BITS = 3
ROUNDS = 12
#: Bits of a digest that deal it to parts start here: up to 6 at first, then 2 for every time that peeling got stuck.
PART_BITS = TABLES * PLACE_BITS
#: Differing digests that a part's table gives back nearly always.
ROOM = 12


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), 0)
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _places() -> Column:
    """(mask, value) of each cell, through all tables: a digest belongs in it if its masked bits have the value."""
    def table(first_bit: int) -> Column:
        mask, step = (F.lit(n << first_bit).cast("long") for n in (CELLS - 1, 1))
        return F.transform(F.sequence(F.lit(0).cast("long"), mask, step), lambda v: F.struct(mask.alias("mask"), v.alias("value")))

    return F.concat(*[table(t * PLACE_BITS) for t in range(TABLES)])


def _in_place(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(place["mask"]) == place["value"]


def _xor(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(of(x)))


def _cell(place: Column, n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(place["mask"].alias("mask"), place["value"].alias("value"), n.alias("n"), keys.alias("keys"), checks.alias("checks"))


def sketch(digests: Column, without: Column | None = None) -> Column:
    """The cells of an array of distinct digests: their place, how many digests they hold, and the XOR of these and of their hashes.

    The digests of ``without``, another version's, are subtracted: those that
    both have cancel, and those that only this one has count -1.
    """
    held_in = lambda p, ds: F.filter(ds, lambda d: _in_place(d, p))
    if without is None:
        held = F.transform(_places(), lambda p: F.struct(p.alias("p"), held_in(p, digests).alias("all")))
        return F.transform(held, lambda h: _cell(h["p"], F.size(h["all"]), _xor(h["all"]), _xor(h["all"], lambda d: F.xxhash64(d))))
    held = F.transform(_places(), lambda p: F.struct(p.alias("p"), held_in(p, digests).alias("a"), held_in(p, without).alias("b")))
    both = F.transform(held, lambda h: F.struct(h["p"].alias("p"), (F.size(h["a"]) - F.size(h["b"])).alias("n"), F.concat(h["a"], h["b"]).alias("all")))
    return F.transform(both, lambda h: _cell(h["p"], h["n"], _xor(h["all"]), _xor(h["all"], lambda d: F.xxhash64(d))))


def peel(cells: Column) -> Column:
    """(cells, found): the digests found in a difference, as (key, n), and the cells without them."""
    single = lambda c: c["n"].isin(1, -1) & (F.xxhash64(c["keys"]) == c["checks"])
    freed = lambda cs: F.array_distinct(F.transform(F.filter(cs, single), lambda c: F.struct(c["keys"].alias("key"), c["n"].alias("n"))))

    def without(cell: Column, held: Column) -> Column:
        return F.when(F.size(held) == 0, cell).otherwise(_cell(
            cell, cell["n"] - F.aggregate(held, F.lit(0), lambda a, f: a + f["n"]),
            cell["keys"].bitwiseXOR(_xor(held, lambda f: f["key"])),
            cell["checks"].bitwiseXOR(_xor(held, lambda f: F.xxhash64(f["key"])))))

    def remove(cs: Column, free: Column) -> Column:
        held = F.transform(cs, lambda c: F.filter(free, lambda f: _in_place(f["key"], c)))
        return F.zip_with(cs, held, without)

    def one_round(state: Column) -> Column:
        # The one-element array hands the freed digests to the lambda, so they are found once.
        return F.element_at(F.transform(F.array(freed(state["cells"])), lambda free: F.when(F.size(free) == 0, state).otherwise(
            F.struct(remove(state["cells"], free).alias("cells"), F.concat(state["found"], free).alias("found")))), 1)

    start = F.struct(cells.alias("cells"), F.array().cast("array<struct<key:bigint,n:int>>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda state, _: one_round(state))


def _dealt(a: Column, b: Column, parts: Column, first_bit: int) -> Column:
    """The digests of both versions by part, as structs (a, b); ``parts`` is a power of two."""
    unit = F.lit(1 << first_bit).cast("long")

    def dealt(mask: Column) -> Column:
        of = lambda x, value: F.filter(x, lambda d: d.bitwiseAND(mask) == value)
        return F.transform(F.sequence(F.lit(0).cast("long"), mask, unit), lambda v: F.struct(of(a, v).alias("a"), of(b, v).alias("b")))

    return F.element_at(F.transform(F.array((parts - 1) * unit), dealt), 1)


def _recovered(pairs: Column) -> Column:
    """Per part (found, a, b): the recovered digests; ``a`` and ``b`` are null unless peeling got stuck."""
    peeled = F.transform(pairs, lambda p: F.struct(peel(sketch(p["a"], without=p["b"])).alias("r"), p.alias("p")))

    def result(x: Column) -> Column:
        done = ~F.exists(x["r"]["cells"], lambda c: (c["n"] != 0) | (c["keys"] != 0))
        return F.struct(F.when(done, x["r"]["found"]).alias("found"), F.when(~done, x["p"]["a"]).alias("a"),
                        F.when(~done, x["p"]["b"]).alias("b"))

    return F.transform(peeled, result)


def differences(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each pair of digest columns: (first, second), how many digests only that one has.

    The digest columns fall away.  The rows are written once; only what peeling
    got stuck on is tried again.
    """
    tried = rows.withColumn("_row", F.monotonically_increasing_id())
    for name, (a, b) in pairs.items():
        size = F.size(a) + F.size(b)
        parts = F.element_at(F.array(*[F.lit(1 << i) for i in range(7)]), F.least(F.lit(7), F.greatest(
            F.lit(1), 1 + F.ceil(F.log2(size / ROOM)).cast("int"))))
        tried = tried.withColumn(f"_{name}", _recovered(_dealt(F.col(a), F.col(b), parts, PART_BITS)))
    only = lambda found, sign: F.size(F.filter(found, lambda f: f["n"] == sign))
    counted = lambda results, sign: F.aggregate(results, F.lit(0), lambda t, r: t + F.coalesce(only(r["found"], sign), F.lit(0)))
    tried = tried.select("*", *[F.struct(
        counted(F.col(f"_{name}"), 1).alias("first"), counted(F.col(f"_{name}"), -1).alias("second")).alias(name) for name in pairs])
    stuck = F.concat(*[F.transform(F.filter(f"_{name}", lambda r: r["a"].isNotNull()), lambda r: F.struct(
        F.lit(name).alias("name"), r["a"].alias("a"), r["b"].alias("b"))) for name in pairs])
    digest_columns = {c for pair in pairs.values() for c in pair}
    written = materialize(tried.withColumn("_stuck", stuck).drop(*digest_columns, *[f"_{n}" for n in pairs]), "differences")

    again = written.select("_row", F.explode("_stuck").alias("s")).select("_row", "s.*")
    more, first_bit = None, PART_BITS + 6
    while not again.isEmpty():
        split = again.withColumn("_part", F.explode(_dealt(F.col("a"), F.col("b"), F.lit(4), first_bit)))
        step = materialize(split.select("_row", "name", F.element_at(_recovered(F.array("_part")), 1).alias("r")).select(
            "_row", "name", only(F.col("r.found"), 1).alias("first"), only(F.col("r.found"), -1).alias("second"), "r.a", "r.b"), "retried")
        found = step.where("a IS NULL").select("_row", "name", "first", "second")
        more = found if more is None else more.unionByName(found)
        again, first_bit = step.where("a IS NOT NULL").select("_row", "name", "a", "b"), first_bit + 2
    if more is not None:
        sums = [F.coalesce(F.sum(F.when(F.col("name") == name, F.col(side))), F.lit(0)).cast("int").alias(f"_{name}_{side}")
                for name in pairs for side in ("first", "second")]
        written = written.join(more.groupBy("_row").agg(*sums), "_row", "left")
        for name in pairs:
            written = written.withColumn(name, F.struct(*[
                (F.col(f"{name}.{side}") + F.coalesce(f"_{name}_{side}", F.lit(0))).alias(side) for side in ("first", "second")]))
            written = written.drop(f"_{name}_first", f"_{name}_second")
    return written.drop("_row", "_stuck")


def likeness(differing: Column, size_a: Column, size_b: Column) -> Column:
    """The share of paragraphs that two versions have in common, from 0 to 1; two empty ones are alike."""
    both, apart = size_a + size_b, differing["first"] + differing["second"]
    return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))


def code(cells: Column) -> Column:
    """A short name of a sketch: 64 hexadecimal digits."""
    return F.sha2(F.array_join(F.transform(cells, lambda c: F.concat_ws(":", c["n"], F.hex(c["keys"]))), ","), 256)
