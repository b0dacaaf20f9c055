"""License statements in texts, found by ordered signature rules.

A rule is a regular expression over the text's lower-cased words, each between
single spaces, with keywords of which every match contains at least one, a
priority and a confidence.  Rules are written as families (how a license names
itself, and its SPDX identifiers and short names) and forms (how a text refers to
a license); every family takes every form.  Short names such as "MIT" mean other
things too, so they count only in forms that speak of licensing.  A detection is dropped if one of higher priority covers its whole
interval, so "licensed under the apache license 2 0" leaves no separate
"apache license".

Everything is SQL functions over one document at a time, without a shuffle.
Null texts count as empty.  Repeated rows give repeated results.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything but digits, ASCII letters and characters beyond ASCII parts words.
NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that are counted wherever their words stand in a row, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

CC, CC_KEYS, CC_VERSION = r"(cc by|creative commons (by|attribution))", ("cc by", "creative commons"), r"( [1-4] [05])?( international)?"

#: label: (keywords, how the license is named, its identifiers and short names), the more particular first.
FAMILIES = {
    "agpl-3.0": (("affero", "agpl"), r"(gnu )?affero general public licen[sc]e( version| v)?( 3| v3)( 0)?", r"(gnu )?agpl( version)? ?v?3( 0)?"),
    "agpl": (("affero", "agpl"), r"(gnu )?affero general public licen[sc]e", r"(gnu )?agpl"),
    "lgpl-2.1": (("lesser", "lgpl"), r"(gnu )?lesser general public licen[sc]e( version| v)?( 2 1| v2 1)", r"(gnu )?lgpl( version)? ?v?2 1"),
    "lgpl-3.0": (("lesser", "lgpl"), r"(gnu )?lesser general public licen[sc]e( version| v)?( 3| v3)( 0)?", r"(gnu )?lgpl( version)? ?v?3( 0)?"),
    "lgpl": (("lesser", "lgpl"), r"(gnu )?lesser general public licen[sc]e", r"(gnu )?lgpl"),
    "gpl-2.0": (("general public", "gpl"), r"(gnu )?general public licen[sc]e( version| v)?( 2| v2)( 0)?", r"(gnu )?gpl( version)? ?v?2( 0)?"),
    "gpl-3.0": (("general public", "gpl"), r"(gnu )?general public licen[sc]e( version| v)?( 3| v3)( 0)?", r"(gnu )?gpl( version)? ?v?3( 0)?"),
    "gpl": (("gpl",), r"(gnu )?gpl( ?v?[23]( 0)?)?", None),
    "apache-2.0": (("apache",), r"apache( software)? licen[sc]e( version| v)?( 2| v2)( 0)?", r"apache( version)? ?v?2( 0)?"),
    "apache-1.1": (("apache",), r"apache( software)? licen[sc]e( version| v)?( 1| v1) 1", r"apache( version)? ?v?1 1"),
    "apache": (("apache",), r"apache( software)? licen[sc]e", r"apache"),
    "mit": ((" mit ",), r"mit( x11)? licen[sc]e", r"mit( 0)?"),
    "bsd-2-clause": (("bsd",), r"(simplified bsd|bsd 2 clause|2 clause bsd|freebsd)( licen[sc]e)?", None),
    "bsd-3-clause": (("bsd",), r"(new bsd|modified bsd|bsd 3 clause|3 clause bsd)( licen[sc]e)?", None),
    "bsd": (("bsd",), r"bsd( style)? licen[sc]e", r"(0)?bsd"),
    "mpl-2.0": (("mozilla", " mpl"), r"mozilla public licen[sc]e( version| v)?( 2| v2)( 0)?", r"mpl( version)? ?v?2( 0)?"),
    "mpl": (("mozilla", " mpl"), r"mozilla public licen[sc]e", r"mpl( 1 [01])?"),
    "epl": (("eclipse", " epl"), r"eclipse public licen[sc]e( version| v)?( [12] 0)?", r"epl( ?v?[12]( 0)?)?"),
    "cddl": (("common development", " cddl"), r"common development and distribution licen[sc]e", r"cddl( 1 [01])?"),
    "isc": ((" isc ",), r"isc licen[sc]e", r"isc"),
    "zlib": (("zlib",), r"zlib( libpng)? licen[sc]e", r"zlib"),
    "boost": (("boost", " bsl "), r"boost software licen[sc]e( version)?( 1 0)?", r"(bsl 1 0|boost)"),
    "artistic": (("artistic",), r"artistic licen[sc]e( version)?( [12] 0)?", r"artistic( [12] 0)?"),
    "python": (("python software", " psf"), r"python software foundation licen[sc]e", r"psf( 2 0)?"),
    "unlicense": (("unlicen",), r"unlicen[sc]e", None),
    "wtfpl": (("wtfpl",), r"wtfpl", None),
    "cc0": (("cc0",), r"cc0( 1 0)?( universal)?", None),
    "cc-by-nc-nd": (CC_KEYS, f"{CC} (nc|non ?commercial) (nd|no ?deriv(ative)?s){CC_VERSION}", None),
    "cc-by-nc-sa": (CC_KEYS, f"{CC} (nc|non ?commercial) (sa|share ?alike){CC_VERSION}", None),
    "cc-by-nc": (CC_KEYS, f"{CC} (nc|non ?commercial){CC_VERSION}", None),
    "cc-by-nd": (CC_KEYS, f"{CC} (nd|no ?deriv(ative)?s){CC_VERSION}", None),
    "cc-by-sa": (CC_KEYS, f"{CC} (sa|share ?alike){CC_VERSION}", None),
    "cc-by": (CC_KEYS, f"{CC}{CC_VERSION}", None),
    "creative-commons": (("creative commons",), r"creative commons( licen[sc]e)?", None),
    "ofl": (("font licen", " ofl"), r"(sil )?open font licen[sc]e( version)?( 1 1)?", r"(sil )?ofl( 1 [01])?"),
    "odbl": (("database licen", " odbl"), r"open (data commons )?database licen[sc]e", r"odbl( 1 0)?"),
    "gfdl": (("documentation licen", " gfdl"), r"(gnu )?free documentation licen[sc]e", r"(gnu )?gfdl( 1 [123])?"),
    "public-domain": (("public domain",), r"public domain", None),
}

#: (what a text says around the name, confidence, which short names count), the surest first; the name stands at {}.
FORMS = [
    (r"spdx licen[sc]e identifier {}", 1.0, "all"),
    # The further licenses of an expression such as "MIT OR Apache-2.0"; see EXPRESSION.
    (r"(or|and|with): {}", 1.0, "all"),
    (r"(opensource|spdx|gnu|choosealicense) (org|com) licen[sc]es?( old licen[sc]es)? {}", 0.95, "all"),
    (r"licen[sc]ed (to you )?under (the )?(terms of (the )?)?{}", 0.95, "all"),
    (r"(released|distributed|published|available|provided) under (the )?(terms of (the )?)?{}", 0.9, "all"),
    (r"under the (terms|conditions) of (the )?{}", 0.85, "all"),
    (r"(subject to|governed by|covered by) (the )?(terms of (the )?)?{}", 0.8, "versioned"),
    (r"{} licen[sc]ed", 0.8, "all"),
    (r"licen[sc]e {}", 0.7, "all"),
    (r"under (the )?{}", 0.65, "versioned"),
    (r"(a|the|this|see) {}", 0.55, "none"),
]

#: An operator between the identifiers of one SPDX expression, however long.  It gets a colon, which no word contains.
EXPRESSION = r"((?:spdx licen[sc]e identifier|(?!^)\G)(?: [^ ]+){1,6}?) (or|and|with)(?= )"

#: Words searched at a time, and words seen on either side of them; the longest match has fewer than 30.
STRETCH, AROUND = 100, 30

#: The Creative Commons licenses that an address names by their short form, the more particular first.
CC_ADDRESSES = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")

#: Statements that name no license of a family: (label, keywords, expression, confidence).
STATEMENTS = [
    ("mit", ("permission is",), r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", ("permission to",), r"permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", ("redistribution",), r"redistribution and use in source and binary forms with or without modification", 1.0),
    ("python", ("identifier python",), r"spdx licen[sc]e identifier python 2 0", 1.0),
    *((f"cc-{name.replace(' ', '-')}", ("creativecommons",), f"creativecommons org licen[sc]es {name}", 0.95) for name in CC_ADDRESSES),
    ("cc0", ("creativecommons",), r"creativecommons org publicdomain zero", 0.95),
    ("public-domain", ("creativecommons",), r"creativecommons org publicdomain mark", 0.95),
    ("apache-2.0", ("apache org",), r"apache org licen[sc]es licen[sc]e 2 0", 0.95),
    ("mpl-2.0", ("mozilla org",), r"mozilla org (en us )?mpl 2 0", 0.95),
    ("unlicense", ("unlicense org",), r"unlicense org", 0.95),
    ("reserved", ("rights reserved", "rights are reserved"), r"all rights (are )?reserved", 0.8),
    ("reserved", ("not be reproduced", "not be copied", "not be redistributed"),
     r"(may|must) not be (reproduced|copied|redistributed)", 0.7),
    ("copyright", ("copyright",), r"copyright( c)?( by)? (19|20)[0-9][0-9]", 0.6),
    ("proprietary", ("proprietary",), r"(confidential and proprietary|proprietary and confidential|proprietary licen[sc]e)", 0.8),
]


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    expression: str
    priority: int
    confidence: float


def signature_rules() -> list[Rule]:
    """Every statement, then every form of every family, then each bare license name; the first is strongest."""
    found = list(STATEMENTS)
    counts = lambda label, which: which == "all" or which == "versioned" and label[-1].isdigit()
    found += [(label, keys, form.format(f"({name}|{short})" if short and counts(label, which) else f"({name})"), sure)
              for form, sure, which in FORMS for label, (keys, name, short) in FAMILIES.items()]
    found += [(label, keys, name, 0.5) for label, (keys, name, _) in FAMILIES.items() if " " in name and label != "public-domain"]
    return [Rule(label, keys, f" {expression}(?= )", i, sure) for i, (label, keys, expression, sure) in enumerate(found)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value worked out once and not wherever it is used."""
    return F.transform(F.array(value), then)[0]


def _spans(words: Column, rule: Column) -> Column:
    """Where a rule's expression matches: the lengths of the gaps and matches before each match add up to its start."""
    both = F.struct(F.regexp_extract_all(words, rule["expression"], F.lit(0)).alias("found"),
                    F.split(words, rule["expression"]).alias("gaps"))
    length = lambda parts: F.aggregate(parts, F.lit(0), lambda a, x: a + F.length(x))
    return _once(both, lambda b: F.transform(b["found"], lambda text, i: F.struct(
        (length(F.slice(b["gaps"], F.lit(1), i + 1)) + length(F.slice(b["found"], F.lit(1), i))).alias("start"),
        F.length(text).alias("length"), rule["label"].alias("label"), rule["priority"].alias("priority"),
        rule["confidence"].alias("confidence"))))


def _stretches(words: Column) -> Column:
    """(first, words): the text in overlapping stretches, each with the place of the first word that is its own."""
    cut = lambda w, first: F.array_join(F.slice(w, F.greatest(first - AROUND, F.lit(0)) + 1, F.least(first, F.lit(AROUND)) + STRETCH + AROUND), " ")
    return _once(F.split(F.trim(words), " "), lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 1, F.lit(STRETCH)),
        lambda first: F.struct(first.alias("first"), F.concat(F.lit(" "), cut(w, first), F.lit(" ")).alias("words"))))


def _detections(stretch: Column, keywords: list[str], rules: Column) -> Column:
    """The detections that begin among a stretch's own words, places and lengths in words."""
    words, first = stretch["words"], stretch["first"]
    present = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(words, k))
    tried = _once(present, lambda p: F.when(F.size(p) > 0, F.filter(rules, lambda r: F.arrays_overlap(r["keywords"], p))))
    covers = lambda a, b: ((a["priority"] < b["priority"]) & (a["start"] <= b["start"])
                           & (a["start"] + a["length"] >= b["start"] + b["length"]))
    kept = _once(F.flatten(F.transform(tried, lambda r: _spans(words, r))),
                 lambda found: F.filter(found, lambda x: ~F.exists(found, lambda y: covers(y, x))))
    placed = F.transform(kept, lambda x: F.struct(
        (F.greatest(first - AROUND, F.lit(0)) + _spaces(F.left(words, x["start"] + 1)) - 1).alias("start"),
        _spaces(F.substr(words, x["start"] + 1, x["length"])).alias("length"), x["label"].alias("label"), x["priority"].alias("priority"),
        x["confidence"].alias("confidence")))
    return F.filter(placed, lambda x: (x["start"] >= first) & (x["start"] < first + STRETCH))


def _rule_table(rules: list[Rule]) -> Column:
    return F.from_json(F.lit(json.dumps([r._asdict() for r in rules])),
                       "array<struct<label string, keywords array<string>, expression string, priority int, confidence double>>")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """Phrase places and license detections of every document.

    ``detections`` holds (start, length, label, priority, confidence), places
    and lengths counted in words.  ``labels`` joins the phrases' labels
    with the detections'.  ``score`` is how likely the text carries a license
    statement: the surest detection's confidence, 0.5 at least where a phrase
    stands, else 0.
    """
    phrases, rules = phrases or PHRASES, rules or signature_rules()
    d = docs.select("doc_id", F.array_remove(F.split(F.coalesce("text", F.lit("")), NOT_WORDS), "").alias("words"))
    d = d.select("doc_id", F.size("words").cast("long").alias("n_words"),
                 F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("words"))
    d = d.withColumn("low", F.lower("words"))
    keywords = sorted({key for rule in rules for key in rule.keywords})
    gate = F.lit(False)
    for key in [*keywords, *phrases]:
        gate = gate | F.contains("low", F.lit(key))
    # Lower-casing ASCII letters alone is slow, so only texts past the gate get it.
    d = d.select("doc_id", "n_words", F.when(gate, F.translate("words", UPPER, LOWER)).alias("words"))
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        has, between = F.contains("words", F.lit(f" {phrase} ")), F.lit(f" {phrase} ")
        places.append(F.when(has, F.regexp_count("words", F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(has, _spaces(F.substring_index("words", f" {phrase} ", 1))))
        lasts.append(F.when(has, F.col("n_words") - len(phrase.split()) - _spaces(F.substring_index("words", f" {phrase} ", -1))))
        labels.append(F.when(has, F.lit(label)))
    one = lambda pick, columns: pick(*columns) if len(columns) > 1 else columns[0]
    table = _rule_table(rules)
    marked = F.when(F.contains("words", F.lit(" identifier ")), F.regexp_replace("words", EXPRESSION, "$1 $2:")).otherwise(F.col("words"))
    found = F.flatten(F.transform(_stretches(marked), lambda s: F.coalesce(_detections(s, keywords, table), F.array())))
    d = d.select(
        "doc_id", "n_words", F.coalesce(sum(places, F.lit(0)), F.lit(0)).cast("long").alias("n_base"),
        one(F.least, firsts).cast("long").alias("first_word"), one(F.greatest, lasts).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"),
        F.when(F.col("words").isNotNull(), found).alias("detections"))
    d = d.withColumn("detections", F.coalesce("detections", F.array().cast(d.schema["detections"].dataType)))
    surest = F.array_max(F.transform("detections", lambda x: x["confidence"]))
    return d.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_sort(F.array_union("base_labels", F.transform("detections", lambda x: x["label"]))).alias("labels"),
        F.greatest(F.coalesce(surest, F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"), "detections")
