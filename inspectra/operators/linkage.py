"""Linking inspection rows to listings, and rolling linked rows up per restaurant.

A link needs equal addresses and either equal phone digits or a loose name
match.  Matching runs on distinct link *keys*, (address, name, phone) and
(address1, listing_name, display_phone), not on rows: both sides are first
reduced to their distinct keys, matching key pairs are found with equi-joins
(see :func:`link_key_pairs`), and only then are the pairs expanded back to
rows.  A busy address therefore costs work in its keys and their shared
tokens, however many violation rows it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.prepare import listing_occurrences, normalize_inspections, recover_grades
from inspectra.sources.schemas import LINKED_COLUMNS, LINKED_INSPECTION_SIDE, LINKED_LISTING_SIDE


def inspection_side(inspections: DataFrame) -> DataFrame:
    """Inspection-side link columns of rows that have an address, copies included."""
    norm = normalize_inspections(inspections)
    return norm.where(F.col("address").isNotNull()).select(*LINKED_INSPECTION_SIDE)


def listing_side(responses: DataFrame) -> DataFrame:
    """Distinct listing-side link columns of businesses that have an address."""
    occ = listing_occurrences(responses, LINKED_LISTING_SIDE)
    return occ.where(F.col("address1").isNotNull()).distinct()


def trivial_name_length(ratio: float, min_matches: int = 0) -> int:
    """The largest token count for which the name test needs no shared token.

    With ``ratio`` 0.8 a name of at most one token matches every name.
    Returns -1 when every match needs a shared token.
    """
    if min_matches > 0:
        return -1
    if ratio <= 0:
        raise ValueError("ratio must be positive")
    length = -1
    while math.floor(ratio * (length + 1)) == 0:
        length += 1
    return length


def common_words(names: DataFrame, name: str = "name", one_in: int = 1000) -> DataFrame:
    """One row with a map from each common word to the number of names that hold it.

    Common words stand in at least one of ``one_in`` names each, so there are at
    most ``one_in`` times as many as a name has words, however many names there are.
    """
    words = names.select(F.explode(F.array_distinct(C.name_tokens(name))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    common = words.where(F.col("n") * one_in >= names.agg(F.count(F.lit(1))).scalar())
    return common.agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("_common"))


def rarest_words(tokens, common, ratio: float = 0.8, min_matches: int = 0) -> Column:
    """The rarest words of a name, just so many that any longer name that matches it holds one of them.

    Such a name shares at least ``needed`` of the words, so it misses at most
    the others: of one word more than these, it has at least one.
    """
    size = F.size(tokens)
    needed = F.greatest(F.floor(size * F.lit(ratio)).cast("int"), F.lit(min_matches))
    count = lambda t: F.when(t == "", F.lit(2**62)).otherwise(F.coalesce(F.try_element_at(common, t), F.lit(0).cast("bigint")))
    ranked = F.array_sort(F.transform(tokens, lambda t: F.struct(count(t).alias("n"), t.alias("t"))))
    return F.array_distinct(F.transform(F.slice(ranked, F.lit(1), F.greatest(size - needed + 1, F.lit(0))), lambda x: x["t"]))


def link_key_pairs(ins_keys: DataFrame, lst_keys: DataFrame, mode: str = "fuzzy",
                   ratio: float = 0.8, min_matches: int = 0, require_phone: bool = False) -> DataFrame:
    """Matching key pairs at one address.

    ``ins_keys`` has (address, name, phone), ``lst_keys`` has
    (address1, listing_name, display_phone), both distinct.  ``mode`` is
    'fuzzy' (phone digits or name) or 'exact' (phone digits only).

    No step compares all keys at an address with each other.  Every key emits
    blocking values, and candidates are the key pairs sharing one at the same
    address (a single equi-join):

    - 'p:' + its phone digits, for phone matches;
    - name words.  The shorter of two matching names has most of its words in
      common with the longer, so one of its few rarest words is in the longer.
      Each side therefore looks its rarest words up among all words of the
      other ('r:' + word for the left side's, 's:' + word for the right's).
      Thousands of names that share 'Restaurant' or 'The' don't meet by it;
    - a name too short to need a shared token (one token, with the default
      ratio) matches every name at its address: it emits 'l' (or 'r' on the
      listing side) and every key of the other side emits 'l' (or 'r') too,
      so those pairs -- links by definition -- meet.

    The exact test then runs on the distinct candidates only.  By default two
    digit-free phones count as equal; ``require_phone`` makes a phone match
    need digits on both sides.
    """
    left = ins_keys.select(
        "address", "name", "phone",
        C.phone_digits("phone").alias("_digits"),
        C.name_tokens("name").alias("_tokens"),
    )
    right = lst_keys.select(
        "address1", "listing_name", "display_phone",
        C.phone_digits("display_phone").alias("_ldigits"),
        C.name_tokens("listing_name").alias("_ltokens"),
    )
    if mode not in ("exact", "fuzzy"):
        raise ValueError(f"unknown link mode {mode!r}")
    short = trivial_name_length(ratio, min_matches) if mode == "fuzzy" else -1
    if mode == "fuzzy":
        common = common_words(ins_keys).scalar()
        left, right = left.withColumn("_common", common), right.withColumn("_common", common)

    def blocks(digits, tokens, own_tag, other_tag, own_words, other_words):
        phone = F.array(F.concat(F.lit("p:"), digits))
        if mode == "exact":
            return phone
        tagged = lambda tag, words: F.transform(F.filter(words, lambda t: t != ""), lambda t: F.concat(F.lit(tag), t))
        own = F.when(F.size(tokens) <= short, F.array(F.lit(own_tag))).otherwise(F.array().cast("array<string>"))
        return F.concat(phone, tagged(own_words, rarest_words(tokens, F.col("_common"), ratio, min_matches)),
                        tagged(other_words, F.array_distinct(tokens)), own, F.array(F.lit(other_tag)))

    lb = left.withColumn("_block", F.explode(blocks(F.col("_digits"), F.col("_tokens"), "l", "r", "r:", "s:")))
    rb = right.withColumn("_lblock", F.explode(blocks(F.col("_ldigits"), F.col("_ltokens"), "r", "l", "s:", "r:")))
    out_cols = ["address", "name", "phone", "listing_name", "display_phone"]
    met = lb.join(rb, (F.col("address") == F.col("address1")) & (F.col("_block") == F.col("_lblock")))
    # Digits and words are taken again from the few candidates, so that no row carries them through the shuffles.
    candidates = met.select(*out_cols).distinct()
    digits = C.phone_digits("phone")
    phone_match = digits == C.phone_digits("display_phone")
    if require_phone:
        phone_match = phone_match & (digits != "")
    if mode == "exact":
        return candidates.where(phone_match)
    words = candidates.select("*", C.name_tokens("name").alias("_tokens"), C.name_tokens("listing_name").alias("_ltokens"))
    name_match = C.same_name_tokens("_tokens", "_ltokens", ratio, min_matches)
    return words.where(phone_match | name_match).select(*out_cols)


def by_site(rows: DataFrame) -> DataFrame:
    """Inspection-side rows with address and name as one column, ``site``.

    Structs are equal if their fields are, nulls included, so a plain join on
    ``site`` finds rows without a name, too.
    """
    return rows.select(F.struct("address", "name").alias("site"), *[c for c in rows.columns if c not in ("address", "name")])


def link(inspections: DataFrame, responses: DataFrame, mode: str = "fuzzy", ratio: float = 0.8, min_matches: int = 0,
         require_phone: bool = False, known_grade: str | None = None) -> DataFrame:
    """Linked rows: one per distinct combination of the 24 linked columns.

    Many-to-many: no best match is chosen and unmatched rows vanish.  Because
    each side is deduplicated on its own columns and the key pairs are
    distinct, every (inspection row, listing row) combination occurs once, so
    no distinct is needed after the expansion joins.

    The inspection rows, by far the most data, are shuffled once, by site:
    removing copies, recovering grades and joining the listings all keep to it.
    ``known_grade`` names a further column for the greatest grade among the
    linked rows of the same name, address and date.
    """
    rows = inspection_side(inspections)
    pairs = side_pairs(rows, listing := listing_side(responses), mode, ratio, min_matches, require_phone)
    return expand_pairs(by_site(rows).repartition("site").distinct(), listing, pairs, known_grade)


def side_pairs(ins: DataFrame, lst: DataFrame, *how) -> DataFrame:
    """The matching key pairs of the rows of both sides."""
    return link_key_pairs(ins.select("address", "name", "phone").distinct(),
                          lst.select("address1", "listing_name", "display_phone").distinct(), *how)


def matched_listings(pairs: DataFrame, lst: DataFrame) -> DataFrame:
    """The listing rows of matching key pairs, each with the address, name and phone (``_phone``) it matches."""
    p, l_ = pairs.alias("p"), lst.alias("l")
    return p.join(
        l_,
        (F.col("p.address") == F.col("l.address1"))
        & F.col("p.listing_name").eqNullSafe(F.col("l.listing_name"))
        & F.col("p.display_phone").eqNullSafe(F.col("l.display_phone")),
    ).select("p.address", "p.name", F.col("p.phone").alias("_phone"), "l.*")


def expand_pairs(ins: DataFrame, lst: DataFrame, pairs: DataFrame, known_grade: str | None = None) -> DataFrame:
    """The linked rows of matching key pairs; ``ins`` has its rows :func:`by_site`."""
    found = by_site(matched_listings(pairs, lst))
    # Not written as an equality: phones would then decide the shuffle, too.
    same_phone = F.coalesce(F.col("phone") == F.col("_phone"), F.col("phone").isNull() & F.col("_phone").isNull())
    more = []
    if known_grade:
        keys = by_site(pairs.select("address", "name", F.col("phone").alias("_phone")).distinct()).alias("k")
        linked = ins.alias("i").join(keys, (F.col("i.site") == F.col("k.site")) & same_phone, "left_semi")
        ins, more = recover_grades(linked, ["site", "inspection_date"], out=known_grade), [known_grade]
    rows = ins.alias("i").join(found.alias("f"), (F.col("i.site") == F.col("f.site")) & same_phone)
    site = {c: F.col(f"i.site.{c}").alias(c) for c in ("address", "name")}
    return rows.select(*[site.get(c, F.col(c)) for c in [*LINKED_COLUMNS, *more]])


def link_listings(inspections: DataFrame, responses: DataFrame, **kwargs) -> DataFrame:
    """Address plus (phone digits or loose name) links."""
    return link(inspections, responses, mode="fuzzy", **kwargs)


def link_exact(inspections: DataFrame, responses: DataFrame) -> DataFrame:
    """Address plus phone digits links; a subset of :func:`link_listings`."""
    return link(inspections, responses, mode="exact")


def name_match_pairs(inspections: DataFrame, responses: DataFrame, ratio: float = 0.8,
                     min_matches: int = 0) -> DataFrame:
    """The name test for every distinct (name, listing_name) found at one address."""
    ins = normalize_inspections(inspections).where(F.col("address").isNotNull())
    ins = ins.select("address", "name").distinct()
    lst = listing_occurrences(responses, ["address1", "listing_name"])
    lst = lst.where(F.col("address1").isNotNull()).distinct()
    pairs = ins.join(lst, F.col("address") == F.col("address1"), "inner").select(
        "name", "listing_name"
    ).distinct()
    ta, tb = C.name_tokens("name"), C.name_tokens("listing_name")
    out = pairs.select(
        "name", "listing_name", ta.alias("_ta"), tb.alias("_tb")
    ).select(
        "name",
        "listing_name",
        C.token_overlap("_ta", "_tb").cast("int").alias("overlap"),
        C.shorter_length("_ta", "_tb").cast("int").alias("shorter"),
        C.same_name_tokens("_ta", "_tb", ratio, min_matches).alias("same_name"),
    )
    return out


def same_phone_pairs(linked: DataFrame) -> DataFrame:
    """The guarded phone test for each distinct linked (phone, display_phone)."""
    return linked.select("phone", "display_phone").distinct().withColumn(
        "same_phone", C.same_phone("phone", "display_phone")
    )


def _latest_struct(order: list, carry: list[str]) -> F.Column:
    """A struct whose ordering is ``order`` then ``carry``; max() of it picks the latest row.

    Struct comparison puts nulls lowest, field by field.
    """
    fields = [e.alias(f"_o{i}") for i, e in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carry]
    return F.struct(*fields)


def restaurant_rollup(linked: DataFrame, key: str = "phone") -> DataFrame:
    """One row per phone (null as ''), with every code, the row count and the latest row.

    violation_codes holds every violation_code of the group, null as '', repeats
    kept, sorted.  The other columns come from the greatest row by
    (inspection date, grade, score, name, remaining columns), nulls lowest.

    Scale: the codes are counted per (key, code) first, so the shuffle carries
    counts rather than one entry per row, and the latest row is a partial
    max; a phone shared by thousands of rows is reduced map-side.  Only the
    final array, whose size is the group's row count by definition, is built
    per key.
    """
    rest = [c for c in LINKED_COLUMNS if c not in (key, "violation_code")]
    tie_break = ["grade", "score", "name"] + [
        c for c in rest if c not in ("inspection_date", "grade", "score", "name")
    ]
    order = [C.parse_date("inspection_date")] + [F.col(c) for c in tie_break]
    latest = _latest_struct(order, rest)
    base = linked.select(
        F.coalesce(F.col(key), F.lit("")).alias(key),
        F.coalesce(F.col("violation_code"), F.lit("")).alias("_code"),
        latest.alias("_latest"),
    )
    per_code = base.groupBy(key, "_code").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_latest").alias("_latest")
    )
    per_key = per_code.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_code", "_n"))).alias("_codes"),
        F.sum("_n").alias("violation_count"),
        F.max("_latest").alias("_latest"),
    )
    codes = F.flatten(F.transform("_codes", lambda x: F.array_repeat(x["_code"], x["_n"].cast("int"))))
    out_cols = []
    for c in [c for c in LINKED_COLUMNS if c != "violation_code"]:
        out_cols.append(F.col(key) if c == key else F.col("_latest")[c].alias(c))
    return per_key.select(
        *out_cols,
        codes.alias("violation_codes"),
        F.col("violation_count").cast("bigint").alias("violation_count"),
    )


def restaurant_code_counts(linked: DataFrame, key: str = "phone") -> DataFrame:
    """(key, violation_code, n): code counts per restaurant, null code as ''.

    The compact form of a restaurant's code list for estimation, so a huge
    list never needs to be exploded from an array.
    """
    return linked.select(
        F.coalesce(F.col(key), F.lit("")).alias(key),
        F.coalesce(F.col("violation_code"), F.lit("")).alias("violation_code"),
    ).groupBy(key, "violation_code").agg(F.count(F.lit(1)).alias("n"))


def scorable_restaurant_grades(linked: DataFrame, key: str = "phone") -> DataFrame:
    """(key, name, grade) of the latest row of each restaurant whose packed code list isn't empty.

    That is so with any non-empty code, and with two or more blank ones, so no
    list is built.
    """
    latest = F.struct(C.parse_date("inspection_date").alias("day"), "grade", "score", "name")
    return linked.groupBy(F.coalesce(key, F.lit("")).alias(key)).agg(
        F.max(latest).alias("latest"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("violation_code") != "").alias("n_codes")
    ).where((F.col("n") > 1) | (F.col("n_codes") > 0)).select(key, "latest.name", "latest.grade")


def establishment_rollup(inspections: DataFrame) -> DataFrame:
    """One row per camis: greatest dba, every code (null as '', repeats kept,
    sorted), row count, and date, score and grade of the greatest row by
    (parsed inspection date, grade, score), nulls lowest.

    As in :func:`restaurant_rollup`, codes are counted per (camis, code) first
    so the shuffle carries counts, not rows.
    """
    latest = F.struct(
        C.parse_date("inspection_date").alias("d"), F.col("grade").alias("g"), F.col("score").alias("s")
    )
    per_code = inspections.select(
        "camis", "dba", F.coalesce("violation_code", F.lit("")).alias("_code"), latest.alias("_l")
    ).groupBy("camis", "_code").agg(
        F.count(F.lit(1)).alias("_n"), F.max("dba").alias("dba"), F.max("_l").alias("_l")
    )
    per_camis = per_code.groupBy("camis").agg(
        F.max("dba").alias("dba"),
        F.array_sort(F.collect_list(F.struct("_code", "_n"))).alias("_codes"),
        F.sum("_n").alias("violation_count"),
        F.max("_l").alias("_l"),
    )
    codes = F.flatten(F.transform("_codes", lambda x: F.array_repeat(x["_code"], x["_n"].cast("int"))))
    return per_camis.select(
        "camis", "dba", codes.alias("violation_codes"),
        F.col("violation_count").cast("bigint"),
        F.col("_l.d").alias("latest_date"), F.col("_l.s").alias("latest_score"),
        F.col("_l.g").alias("latest_grade"),
    )


def latest_graded_inspection(inspections: DataFrame) -> DataFrame:
    """Per camis, the latest date with an A, B or C grade (dates that do not
    parse are ignored), the greatest grade on that date and the greatest score.

    Grouped per (camis, date) first, then per camis, so both steps are
    partial aggregations.
    """
    d = C.parse_date("inspection_date")
    rows = inspections.where(F.col("grade").isin(*C.GRADES) & d.isNotNull()).select(
        "camis", d.alias("d"), "grade", "score"
    )
    per_date = rows.groupBy("camis", "d").agg(F.max("grade").alias("g"), F.max("score").alias("s"))
    per_camis = per_date.groupBy("camis").agg(F.max(F.struct("d", "g", "s")).alias("x"))
    return per_camis.select(
        "camis", F.col("x.d").alias("latest_date"), F.col("x.g").alias("grade"),
        F.col("x.s").alias("score"),
    )
