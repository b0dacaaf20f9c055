"""License detections against a plain search of whole texts, on texts made up for the test."""

import random
import re
import time

import pytest

from inspectra.llm import licenses

SCHEMA = "doc_id long, text string"


def plain(text):
    """(n_words, n_base, first_word, last_word, base_labels, labels) by looking at every place."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    joined = f" {' '.join(words)} "
    found = [(*m.span(), r.priority, r.label) for r in licenses.signature_rules() for m in re.finditer(r.expression, joined)]
    kept = {x[3] for x in found if not any(y[2] < x[2] and y[0] <= x[0] and y[1] >= x[1] for y in found)}
    base, starts = {label for _, label in places}, [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(base), sorted(base | kept)


def test_detections_equal_a_search_of_the_whole_text(spark):
    draw = random.Random(8)
    some = ["CC-BY", "All rights reserved.", "GNU General Public License v3", "licensed under the Apache License, Version 2.0", "MIT license",
            "https://creativecommons.org/licenses/by-nc/4.0/", "under the terms of the Mozilla Public License", "Copyright (c) 2019", "cc", "by"]
    texts = [None, "", "...", "É", "cc by cc by"]
    for size in (1, 5, 60, 400):
        texts += [" ".join(draw.choice(some) if draw.random() < 0.15 else draw.choice(["stone", "größe", "a", "x9,"]) for _ in range(size))
                  for _ in range(12)]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found} == dict(enumerate(map(plain, texts)))


@pytest.mark.parametrize("address, label", [
    ("https://creativecommons.org/licenses/by-sa/4.0", "cc-by-sa"), ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
    ("https://opensource.org/licenses/MIT", "mit"), ("https://www.gnu.org/licenses/gpl-3.0.html", "gpl-3.0"),
    ("https://creativecommons.org/publicdomain/zero/1.0/", "cc0"), ("https://www.mozilla.org/en-US/MPL/2.0/", "mpl-2.0")])
def test_addresses_of_licenses_are_detected(spark, address, label):
    assert licenses.scan_licenses(spark.createDataFrame([(1, f"see {address} there")], SCHEMA)).first().labels == [label]


def test_every_license_of_a_long_expression_counts(spark):
    text = "SPDX-License-Identifier: MIT OR Apache-2.0 OR BSD-3-Clause OR MPL-2.0 OR ISC OR Zlib OR GPL-2.0 WITH Classpath OR EPL-2.0. Tea or boost"
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert {"mit", "apache-2.0", "bsd-3-clause", "mpl-2.0", "isc", "zlib", "gpl-2.0", "epl"} <= set(found.labels)


def test_time_grows_with_the_text_and_no_faster(spark):
    def seconds(copies):
        began = time.time()
        found = licenses.scan_licenses(spark.createDataFrame([(1, "license MIT " * copies)], SCHEMA)).first()
        assert len(found.detections) == copies
        return time.time() - began

    seconds(1000)
    assert seconds(80_000) < 20 * max(seconds(10_000), 0.5)
