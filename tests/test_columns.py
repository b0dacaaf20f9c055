"""Column operators on small hand-made values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from inspectra.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def values(spark, fn, items, schema="v string"):
    df = spark.createDataFrame([(x,) for x in items], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case(spark):
    got = values(spark, C.title_case, ["JOE'S B-B-Q", "a  b", " lead", "MAIN\tSTREET", None])
    assert got == ["Joe's B-b-q", "A  B", " Lead", "Main\tstreet", None]


def test_build_address_null_when_part_missing(spark):
    df = spark.createDataFrame([("12", "MAIN ST"), (None, "X"), ("1", None)], "b string, s string")
    got = [r[0] for r in df.select(C.build_address("b", "s")).collect()]
    assert got == ["12 Main St", None, None]


def test_phone_digits(spark):
    got = values(spark, C.phone_digits, ["(212) 555-0100", "+1 212", "n/a", None, "٣١٢"])
    assert got == ["2125550100", "1212", "", "", ""]


def test_same_phone_guarded(spark):
    df = spark.createDataFrame(
        [("", ""), ("2125550100", "(212) 555-0100"), (None, "1"), ("1", "2")], "p string, d string"
    )
    got = [r[0] for r in df.select(C.same_phone("p", "d")).collect()]
    assert got == [False, True, False, False]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ("Solo", "Taco Hut", True),
        ("", "X Y", True),
        ("Joe Pizza", "Ray Pizza", True),
        ("Joe Pizza", "joe pizza", False),
        ("A A B", "A A D", True),
        ("A A B", "A C D", False),
        ("A B C D E", "A B C D X", True),
        ("A B C D E", "A B C X Y", False),
        (None, "Anything Here", True),
        ("A B  ", "A B", True),
    ],
)
def test_same_name(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(C.same_name("a", "b")).first()[0] is expected


def test_token_overlap_is_multiset(spark):
    df = spark.createDataFrame([("A A A B", "A A C")], "a string, b string")
    row = df.select(C.token_overlap(C.name_tokens("a"), C.name_tokens("b"))).first()
    assert row[0] == 2


def test_price_tier(spark):
    assert values(spark, C.price_tier, ["$$", "$$$$$", "", None, "$"]) == [2, 0, 0, 0, 1]


def test_parse_score(spark):
    assert values(spark, C.parse_score, ["", "null", "-1", None, "12"]) == [0.0, 0.0, -1.0, 0.0, 12.0]


def test_grade_ordinal(spark):
    assert values(spark, C.grade_ordinal, ["A", "B", "C", "P", "Z", "a", None]) == [1, 2, 3, 4, 0, 0, 0]


def test_date_key(spark):
    got = values(spark, C.date_key, ["03/07/2017", "01/01/1900", "3/7/2016", "02/30/2016", None])
    assert got == [20170307, 19000101, None, None, None]


def test_score_to_grade(spark):
    got = values(spark, C.score_to_grade, [13.49, 13.5, 27.49, 27.5, -1.0, None], "v double")
    assert got == ["A", "B", "B", "C", "A", None]


def test_code_number(spark):
    got = values(spark, C.code_number, ["02A", "04L", "05B", "10F", "", None])
    assert got == [37, 68, 68, 122, 0, 0]


def test_string_number(spark):
    got = values(spark, C.string_number, ["$", "$$", "A", "P", "C", "", None, "a1"])
    assert got == [16.0, 608.0, 0.0, 15.0, 2.0, 0.0, 0.0, 1.0]


def test_argmax_grade_ties(spark):
    df = spark.createDataFrame([(1, 1, 1), (0, 2, 2), (0, 1, 2), (3, 1, 0)], "a int, b int, c int")
    got = [r[0] for r in df.select(C.argmax_grade("a", "b", "c")).collect()]
    assert got == ["A", "B", "C", "A"]


def test_unpack_codes_like_java_split(spark):
    got = values(spark, lambda c: F.size(C.unpack_codes(c)), ["", "|", "a|b", "a||", "|a", "||"])
    assert got == [1, 0, 2, 1, 2, 0]


def test_one_hot(spark):
    df = spark.createDataFrame([("b",), ("z",), (None,)], "v string").withColumn(
        "vocab", F.array(F.lit("a"), F.lit("b"), F.lit("c"))
    )
    got = [r[0] for r in df.select(C.one_hot("v", "vocab")).collect()]
    assert got == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]
