"""Document fingerprints against comparing sets of paragraphs.  The texts are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from inspectra.llm import fingerprints as f


def paragraphs(text):
    return set(re.findall(r"[^\n]{120}[^\n.!?]*[.!?]?|[^\n]+", text or ""))


def test_differences_are_recovered_from_the_sketches(spark):
    draw = random.Random(4)
    line = lambda: f"line {draw.randint(0, 10**9)}" + " and so on." * draw.choice([0, 1, 30])
    rows = [(None, None), ("", "x"), ("a\nb\na", "b\na"), ("same", "same")]
    for n in (1, 3, 12, 40, 150, 3000):
        for changed in (0, 1, n // 2, n):
            lines = [line() for _ in range(n)]
            rows.append(("\n".join(lines), "\n".join(lines[changed:] + [line() for _ in range(changed // 2)])))
    frame = spark.createDataFrame([(i, a, b, 1) for i, (a, b) in enumerate(rows)], "doc_id long, a string, b string, n int").repartition(4)
    frame = frame.withColumns({"da": f.digests(F.col("a")), "db": f.digests(F.col("b"))})
    frame = frame.withColumns({"na": F.size("da"), "nb": F.size("db"), "same": F.to_json(f.sketch(F.col("da"))) == F.to_json(f.sketch(F.col("db")))})
    found = f.differences(frame, {"apart": ("da", "db")}).withColumn("near", f.likeness(F.col("apart"), F.col("na"), F.col("nb")))
    assert found.columns == ["doc_id", "a", "b", "n", "na", "nb", "same", "apart", "near"]
    for r in found.collect():
        a, b = paragraphs(r.a), paragraphs(r.b)
        assert tuple(r.apart) == (len(a - b), len(b - a)) and r.same == (a == b)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12
    assert f.differences(frame.limit(0), {"apart": ("da", "db")}).count() == 0
