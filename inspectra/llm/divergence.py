"""Document quality from how far its characters and common words lie from its language.

Every text is reduced to two histograms: its character classes (letters,
digits, punctuation, symbols) and how often it uses each common word of its
language.  The reference of a language is the mean histogram of its
documents.  A document is kept if the Jensen-Shannon distances to both
references stay under their limits; a guard skips a distance where the text is
too short to have a stable histogram.

Everything is built from SQL functions, one document at a time: the only rows
that meet are the per-language references, at most one per listed language and
one for all others.

Null texts count as empty.  A null or unlisted language shares one reference
and has no common words.  Repeated rows are judged one by one, alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.session import materialize

SEPARATORS = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

#: The commonest function words of each language, the bins of the word histogram.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "by"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
}

#: What each character-class bin leaves once every other character is deleted.
CHARACTER_CLASSES = {
    "letters": r"[^\p{L}\p{M}]+",
    "digits": r"[^\p{N}]+",
    "punctuation": r"[^.,;:!?'\"()\-]+",
    "symbols": NOT_SYMBOLS,
}


def words_of(text: Column) -> Column:
    """The words between runs of ASCII white space."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def repeated_window_words(frame: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: how many words lie in a 3-word window that the text has twice or more.

    Windows are sorted by hash with their starts, equal neighbours give the
    repeated starts, and each start covers up to three words not yet covered.
    """
    frame = frame.withColumn("_windows", F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(
            w, F.get(F.col(words), i + 1), F.get(F.col(words), i + 2)))))
    frame = frame.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    frame = frame.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, j: (x["h"] == F.get(F.col("_sorted"), j + 1)["h"])
                 | (x["h"] == F.get(F.col("_sorted"), j - 1)["h"])), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(3), F.coalesce(s - F.get(F.col("_starts"), j - 1), F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return frame.withColumn(out, F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows", "_sorted", "_starts")


def _known(lang: Column, common_words: dict[str, list[str]]) -> Column:
    return F.when(lang.isin(list(common_words)), lang).otherwise("")


def _word_bins(lang: Column, words: Column, common_words: dict[str, list[str]]) -> Column:
    """How often each common word of the language stands in the text, in either case."""
    lists = F.create_map(*[x for k, ws in common_words.items() for x in (F.lit(k), F.array(*map(F.lit, ws)))])
    listed = F.coalesce(F.try_element_at(lists, lang), F.array().cast("array<string>"))
    common = F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: F.array_contains(listed, w))
    # The one-element array hands the filtered words to the lambda, so they are made once.
    return F.flatten(F.transform(F.array(common), lambda c: F.transform(
        listed, lambda w: (F.size(c) - F.size(F.array_remove(c, w))).cast("double"))))


def text_measures(docs: DataFrame, common_words: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document: word, line, symbol and repetition counts, and both histograms."""
    common_words = common_words or COMMON_WORDS
    text = F.coalesce(F.col("text"), F.lit(""))
    d = docs.select("doc_id", _known(F.col("lang"), common_words).alias("lang"), text.alias("text"))
    d = d.withColumn("words", words_of(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    d = d.select(
        "doc_id", "lang", "words", F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("joined"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    d = d.select("*", F.length("joined").cast("long").alias("word_chars"), *[
        F.length(F.regexp_replace("joined", others, "")).cast("long").alias(f"n_{name}")
        for name, others in CHARACTER_CLASSES.items()])
    d = repeated_window_words(d, "words", "n_repeat_words")
    bins = [F.col(f"n_{name}").cast("double") for name in CHARACTER_CLASSES]
    other = F.greatest(F.lit(0.0), F.col("word_chars") - sum(bins[1:], bins[0]))
    d = d.withColumn("word_bins", _word_bins(F.col("lang"), F.col("words"), common_words))
    in_bins = F.aggregate("word_bins", F.lit(0.0), lambda a, x: a + x)
    return d.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*bins, other).alias("char_histogram"),
        F.concat("word_bins", F.array(F.greatest(F.lit(0.0), F.col("n_words") - in_bins))).alias("word_histogram"))


def shares(histogram: Column) -> Column:
    """A histogram scaled to sum to one; all zeros stay zeros."""
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def judge_quality(
    docs: DataFrame,
    common_words: dict[str, list[str]] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_char_distance: float = 0.25,
    max_word_distance: float = 0.25,
    min_histogram_words: int = 100,
) -> DataFrame:
    """Quality counts, distances and verdict of every document.

    ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent``
    of them in repeated 3-word windows.  ``kept`` is false for those and for
    texts too far from their language.  The word histogram is compared from
    ``min_histogram_words`` words on, and only where the language has a list.
    """
    measured = materialize(text_measures(docs, common_words), "text-measures")
    measured = measured.withColumn("base_failed", (F.col("n_words") < min_words)
                                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    rows = measured.withColumn("char_shares", shares(F.col("char_histogram"))).withColumn(
        "word_shares", shares(F.col("word_histogram")))
    good = rows.where(~F.col("base_failed"))
    means = []
    for name in ("char", "word"):
        means.append(good.select("lang", F.posexplode(f"{name}_shares").alias("bin", "share")).groupBy("lang", "bin").agg(
            F.avg("share").alias("share")).groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("bin", "share"))),
                                                                          lambda x: x["share"]).alias(f"{name}_reference")))
    # One row per listed language and one for the rest, whatever the number of documents.
    reference = means[0].join(means[1], "lang")
    rows = rows.join(F.broadcast(reference), "lang", "left")
    rows = rows.withColumns({
        "char_distance": jensen_shannon(F.col("char_shares"), F.col("char_reference")),
        "word_distance": F.when((F.col("n_words") >= min_histogram_words) & (F.size("word_shares") > 1),
                                jensen_shannon(F.col("word_shares"), F.col("word_reference")))})
    near = (F.coalesce("char_distance", F.lit(0.0)) <= max_char_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & near).alias("kept"), "char_distance", "word_distance")
