"""Listings for establishments whose address is abbreviated or misspelt on one side.

Two addresses correspond if they have equally many words and each word equals
its counterpart, is an abbreviation of it ('blvd', 'boulevard') or, once at
most, differs from it by one character.  Words with a digit must be equal.

Addresses are not compared with each other.  Each emits a few keys, and only
those with a key in common are checked: its words with a digit and the first
letters of the others and, for one misspelt word at a time, the same with all of
that word's deletion variants (the word, and the word without each one of its
characters).  Words one edit apart share such a variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.linkage import link_key_pairs
from inspectra.operators.prepare import listing_occurrences
from inspectra.session import materialize

MISSPELT_FROM = 3  # characters that a word needs to count as misspelt


def address_words(address) -> Column:
    """The words of an address in lower case."""
    return F.array_remove(F.split(F.lower(address), r"\s+"), "")


def _has_digit(word: Column) -> Column:
    return word.rlike("[0-9]")


def address_keys(words: Column) -> Column:
    """What an address is looked up by; corresponding addresses have a key in common."""
    initials = F.transform(words, lambda w: F.when(_has_digit(w), w).otherwise(F.substring(w, 1, 1)))
    variants = lambda w: F.concat(F.array(w), F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(
        F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1, F.length(w)))))
    with_word = lambda i, v: F.array_join(F.transform(initials, lambda x, j: F.when(i == j, F.concat(F.lit("~"), v)).otherwise(x)), " ")
    misspelt = F.flatten(F.transform(words, lambda w, i: F.when(
        _has_digit(w) | (F.length(w) < MISSPELT_FROM), F.array().cast("array<string>")).otherwise(
        F.transform(variants(w), lambda v: with_word(i, v)))))
    return F.array_distinct(F.concat(F.array(F.array_join(initials, " ")), misspelt))


def is_abbreviation(a: Column, b: Column) -> Column:
    """Whether the shorter word has the longer one's first character, and its characters occur in order in the longer."""
    short, long = F.when(F.length(a) <= F.length(b), a).otherwise(b), F.when(F.length(a) <= F.length(b), b).otherwise(a)
    # The place of each character after that of the one before; 0 once one is missing.
    last = F.aggregate(F.sequence(F.lit(2), F.length(short)), F.lit(1), lambda at, i: F.when(at == 0, 0).otherwise(
        F.call_function("locate", F.substr(short, i, F.lit(1)), long, at + 1)))
    return (F.substring(a, 1, 1) == F.substring(b, 1, 1)) & ((F.length(short) == 1) | (last > 0))


def corresponding(addresses: DataFrame, listed: DataFrame) -> DataFrame:
    """(address, address1, misspelt): the distinct ``address1`` of ``listed`` that correspond to each distinct ``address``."""
    keyed = lambda df, name, words: df.select(name, address_words(name).alias(words)).where(F.size(words) > 0).select(
        name, words, F.explode(address_keys(F.col(words))).alias("key"))
    met = keyed(addresses, "address", "a").join(keyed(listed, "address1", "b"), "key").where(F.size("a") == F.size("b")).select(
        "address", "address1", "a", "b").dropDuplicates(["address", "address1"])
    differing = F.filter(F.arrays_zip("a", "b"), lambda w: w["a"] != w["b"])
    fits = lambda w: ~_has_digit(w["a"]) & ~_has_digit(w["b"])
    rest = met.select("address", "address1", differing.alias("differing")).where(F.forall("differing", fits)).select(
        "address", "address1", F.filter("differing", lambda w: ~is_abbreviation(w["a"], w["b"])).alias("edits"))
    one_edit = F.forall("edits", lambda w: (F.length(w["a"]) >= MISSPELT_FROM) & (F.length(w["b"]) >= MISSPELT_FROM)
                        & (F.levenshtein(w["a"], w["b"]) == 1))
    return rest.where((F.size("edits") <= 1) & one_edit).select("address", "address1", (F.size("edits") > 0).alias("misspelt"))


def variant_links(inspections: DataFrame, responses: DataFrame, unlinked: DataFrame) -> DataFrame:
    """Businesses at corresponding addresses whose phone or name matches, for each camis of ``unlinked``.

    Phones and names are matched as in linking, within each pair of
    corresponding addresses in place of one address.
    """
    places = inspections.select("camis", C.title_case("dba").alias("name"), C.build_address("building", "street").alias("address"),
                                "phone").where(F.col("address").isNotNull()).join(unlinked.select("camis"), "camis", "left_semi")
    places = materialize(places.distinct(), "unlinked-places")
    businesses = listing_occurrences(responses, ["id", "address1", "listing_name", "display_phone"]).where(
        F.col("id").isNotNull() & F.col("address1").isNotNull()).distinct()
    pairs = materialize(corresponding(places.select("address").distinct(), businesses.select("address1").distinct()), "address-pairs")
    place = F.struct("address", "address1", "misspelt").alias("place")
    here = places.join(pairs, "address").select("camis", place, "name", "phone")
    there = businesses.join(pairs, "address1").select("id", place, "listing_name", "display_phone")
    matches = link_key_pairs(here.select(F.col("place").alias("address"), "name", "phone").distinct(),
                             there.select(F.col("place").alias("address1"), "listing_name", "display_phone").distinct(), require_phone=True)
    m = matches.withColumnRenamed("address", "place").alias("m")
    same = lambda side, *cols: [F.col(f"m.{c}").eqNullSafe(F.col(f"{side}.{c}")) for c in cols]
    all_of = lambda conditions: conditions[0] & conditions[1] & conditions[2]
    found = m.join(here.alias("h"), all_of(same("h", "place", "name", "phone"))).join(
        there.alias("t"), all_of(same("t", "place", "listing_name", "display_phone")))
    digits = C.phone_digits("m.phone")
    return found.groupBy("h.camis", "t.id", "m.place").agg(
        F.bool_or((digits != "") & (digits == C.phone_digits("m.display_phone"))).alias("phone_match"),
        F.bool_or(C.same_name("m.name", "m.listing_name")).alias("name_match")).select(
        "camis", "id", "place.address", "place.address1", "phone_match", "name_match", "place.misspelt")
