"""Links by name equal the test of all pairs, at a busy address too.  The names are made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators import linkage


def same_name(a, b, ratio, least):
    a, b = (re.split(r"\s+", x.rstrip()) for x in (a, b))
    shared = Counter(t for t in a if t) & Counter(t for t in b if t)
    return sum(shared.values()) >= max(int(ratio * min(len(a), len(b)) + 1e-9), least)


def test_links_equal_the_test_of_all_pairs(spark):
    draw = random.Random(8)
    words = ["The", "Restaurant", "Restaurant", "Cafe", "Pizza", "New", "York", "", *"ABCDEFGHIJKLMNOP"]
    names = lambda n: sorted({" ".join(draw.choice(words) for _ in range(draw.randint(1, 6))) for _ in range(n)})
    left, right = names(150), names(150)
    ins = spark.createDataFrame([("5 Main", n, f"1{i}") for i, n in enumerate(left)], "address string, name string, phone string")
    lst = spark.createDataFrame([("5 Main", n, f"2{i}") for i, n in enumerate(right)], "address1 string, listing_name string, display_phone string")
    for ratio, least in ((0.8, 0), (0.5, 0), (0.8, 2), (1.0, 1)):
        found = {(r.name, r.listing_name) for r in linkage.link_key_pairs(ins, lst, ratio=ratio, min_matches=least).collect()}
        assert found == {(a, b) for a in left for b in right if same_name(a, b, ratio, least)}, (ratio, least)


def test_names_at_a_busy_address_are_looked_up_by_few_rare_words(spark):
    names = spark.range(3000).select(F.concat_ws(" ", F.concat(F.lit("A"), F.col("id")), F.concat(F.lit("B"), F.col("id")),
                                                 F.lit("Noodle"), F.lit("Restaurant")).alias("name"))
    words = names.crossJoin(linkage.common_words(names)).select(
        F.explode(linkage.rarest_words(C.name_tokens("name"), F.col("_common"))).alias("word")).groupBy("word").count()
    most = words.agg(F.max("count"), F.count("word")).first()
    assert tuple(most) == (1, 6000)  # two words each, which no other name has
