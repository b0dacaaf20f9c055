"""Column-to-column operators.

All are built-in Spark expressions (higher-order functions where a fold is
needed), so they run inside the JVM and need no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRADES = ("A", "B", "C")

# Score thresholds of the letter grades: below 13.5 is A, below 27.5 is B.
GRADE_A_BELOW = 13.5
GRADE_B_BELOW = 27.5

# Price texts and their tiers.
PRICE_TIERS = ("$", "$$", "$$$", "$$$$")

# Grade letters and their ordinals; anything else is 0.
GRADE_ORDINALS = {"A": 1, "B": 2, "C": 3, "P": 4}

DATE_FORMAT = "MM/dd/yyyy"
_ZERO_PADDED_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Capitalise each word split on single spaces; the rest of a word is lower-cased."""
    return F.initcap(_col(c))


def build_address(building, street) -> Column:
    """Title-cased building, a space, title-cased street; null when either is null."""
    return F.concat(title_case(building), F.lit(" "), title_case(street))


def phone_digits(c) -> Column:
    """ASCII digits of a phone text in order; null and digit-free text give ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9]", "")


def same_phone(phone, display_phone) -> Column:
    """Guarded phone test: false when either side is null or empty, else
    digits(display_phone) equals phone as written."""
    p, d = _col(phone), _col(display_phone)
    return F.coalesce((p != "") & (d != "") & (phone_digits(d) == p), F.lit(False))


def name_tokens(c) -> Column:
    """Tokens of a name: trailing white space dropped, then split on runs of it.

    '' is one empty token; a leading empty token is kept.
    """
    trimmed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"\s+$", "")
    return F.split(trimmed, r"\s+")


def token_overlap(tokens_a, tokens_b) -> Column:
    """Multiset overlap: over distinct non-empty shared tokens, the sum of the
    lesser of each token's counts in the two lists."""
    a, b = _col(tokens_a), _col(tokens_b)
    shared = F.filter(F.array_intersect(a, b), lambda t: t != "")
    return F.aggregate(
        shared,
        F.lit(0),
        lambda acc, t: acc
        + F.least(F.size(F.filter(a, lambda x: x == t)), F.size(F.filter(b, lambda y: y == t))),
    )


def shorter_length(tokens_a, tokens_b) -> Column:
    return F.least(F.size(_col(tokens_a)), F.size(_col(tokens_b)))


def same_name_tokens(tokens_a, tokens_b, ratio: float = 0.8, min_matches: int = 0) -> Column:
    """Loose name match on token lists: overlap >= floor(ratio x shorter length)."""
    need = F.greatest(F.floor(shorter_length(tokens_a, tokens_b) * F.lit(ratio)), F.lit(min_matches))
    return token_overlap(tokens_a, tokens_b) >= need


def same_name(a, b, ratio: float = 0.8, min_matches: int = 0) -> Column:
    return same_name_tokens(name_tokens(a), name_tokens(b), ratio, min_matches)


def price_tier(c) -> Column:
    """'$' to '$$$$' give 1 to 4; anything else, null included, gives 0."""
    c = _col(c)
    return F.when(c.isin(*PRICE_TIERS), F.length(c)).otherwise(F.lit(0)).cast("int")


def parse_score(c) -> Column:
    """Score text to a double: null, '' and 'null' read as 0, unparsable as null."""
    c = _col(c).cast("string")
    missing = c.isNull() | (c == "") | (c == "null")
    return F.when(missing, F.lit(0.0)).otherwise(c.try_cast("double"))


def grade_ordinal(c) -> Column:
    """A 1, B 2, C 3, P 4; anything else, null included, 0."""
    c = _col(c)
    expr = F.lit(0)
    for letter, value in reversed(list(GRADE_ORDINALS.items())):
        expr = F.when(c == letter, F.lit(value)).otherwise(expr)
    return F.coalesce(expr, F.lit(0)).cast("int")


def parse_date(c) -> Column:
    """A zero-padded MM/dd/yyyy text as a date; any other text gives null."""
    c = _col(c)
    return F.when(c.rlike(_ZERO_PADDED_DATE), F.try_to_date(c, DATE_FORMAT))


def date_key(c) -> Column:
    """The date as the number yyyyMMdd, or null when the text is not a valid date."""
    d = parse_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def score_to_grade(c) -> Column:
    """The grade a (mean) score implies; null stays null."""
    c = _col(c)
    return (
        F.when(c < GRADE_A_BELOW, F.lit("A"))
        .when(c < GRADE_B_BELOW, F.lit("B"))
        .when(c.isNotNull(), F.lit("C"))
    )


def _code_points(c) -> Column:
    """The code points of a text, left to right; null gives an empty array."""
    chars = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit("(?s)."), 0)
    return F.transform(F.filter(chars, lambda ch: ch != ""), lambda ch: F.ascii(ch))


def code_number(c) -> Column:
    """Decimal fold of a violation code: acc x 10 + (code point - 48) per character.

    Distinct codes may share a number ('04L' and '05B' both give 68); null and
    '' give 0.
    """
    return F.aggregate(
        _code_points(c), F.lit(0).cast("bigint"), lambda acc, p: acc * 10 + (p - 48)
    )


def string_number(c) -> Column:
    """Base-37 fold of a text: digits count 0-9, letters of either case 0-25,
    any other character its code point minus 20; null and '' give 0."""

    def value(p):
        return (
            F.when((p >= 48) & (p <= 57), p - 48)
            .when((p >= 97) & (p <= 122), p - 97)
            .when((p >= 65) & (p <= 90), p - 65)
            .otherwise(p - 20)
        )

    return F.aggregate(
        _code_points(c), F.lit(0.0), lambda acc, p: acc * 37.0 + value(p).cast("double")
    )


def grade_indicator(c) -> list[Column]:
    """Unit triple for A, B, C; other grades give zeros."""
    c = _col(c)
    return [F.when(c == g, 1).otherwise(0) for g in GRADES]


def argmax_grade(w_a, w_b, w_c) -> Column:
    """The grade with the largest weight; ties go to A, then B."""
    a, b, c = _col(w_a), _col(w_b), _col(w_c)
    return F.when((a >= b) & (a >= c), F.lit("A")).when(b >= c, F.lit("B")).otherwise(F.lit("C"))


def pack_codes(c) -> Column:
    """A code list as '|'-separated text."""
    return F.array_join(_col(c), "|")


def unpack_codes(c) -> Column:
    """Split packed codes at every '|', dropping trailing empty parts.

    '' gives one empty part and '|' gives none, like splitting a string in Java.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"\|+$", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\|", -1))
    )


def one_hot(value, vocab) -> Column:
    """Full-width one-hot of ``value`` over an array column ``vocab``; unknown
    and null values give all zeros."""
    v = _col(value)
    return F.transform(_col(vocab), lambda x: F.when(x == v, F.lit(1.0)).otherwise(F.lit(0.0)))
