"""Corresponding addresses against comparing all pairs.  The addresses are made up for the test."""

import random
import re

from inspectra.operators import addresses


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


def correspond(a, b):
    """None, or whether a word is misspelt."""
    a, b = a.lower().split(), b.lower().split()
    edits = 0
    for x, y in zip(a, b) if len(a) == len(b) else [("1", "")]:
        if x == y:
            continue
        if re.search("[0-9]", x + y):
            return None
        short, long = sorted((x, y), key=len)
        if x[0] == y[0] and re.search("^" + ".*".join(map(re.escape, short)), long):
            continue
        edits += 1
        if edits > 1 or min(len(x), len(y)) < 3 or not one_edit(x, y):
            return None
    return edits > 0


def test_addresses_equal_the_comparison_of_all_pairs(spark):
    draw = random.Random(9)
    words = ["Boulevard", "Blvd", "Broadway", "Brodway", "roadway", "Street", "St", "Strete", "Stret", "W", "West", "Wst", "est", "42", "42nd",
             "Ave", "Avenue", "Av.", "Ale", "AA", "A"]
    some = lambda: sorted({f"{draw.choice([1, 1, 2, '37-12'])}  " + " ".join(draw.choice(words) for _ in range(draw.randint(0, 3))) for _ in range(500)})
    left, right = [*some(), " ", "Broadway"], [*some(), "", "Broadwya", "roadway", "broadway"]
    found = {(r.address, r.address1): r.misspelt for r in addresses.corresponding(
        spark.createDataFrame([(a,) for a in left], "address string"), spark.createDataFrame([(a,) for a in right], "address1 string")).collect()}
    want = {(a, b): m for a in left for b in right if a.split() and b.split() and (m := correspond(a, b)) is not None}
    assert found == want, sorted(found.items() ^ want.items())[:8]
    assert sum(want.values()) > 20
