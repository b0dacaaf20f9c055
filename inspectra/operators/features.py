"""Feature tables for the grade models, scaling, encodings and feature statistics.

Global statistics (ranges, vocabularies) are one-row aggregates joined by a
broadcast cross join: one row whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import columns as C

FULL_FEATURES = ("latitude", "longitude", "price_tier", "rating", "review_count", "date_key",
                 "code_number")
CUISINE_FEATURES = FULL_FEATURES[:-1]


def _raw_feature(name: str):
    exprs = {
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "price_tier": C.price_tier("price"),
        "rating": F.col("rating"),
        "review_count": F.col("review_count"),
        "date_key": C.date_key("inspection_date"),
        "code_number": C.code_number("violation_code"),
    }
    return F.coalesce(exprs[name].cast("double"), F.lit(0.0)).alias(name)


def grade_label(grade: str = "grade"):
    return C.grade_ordinal(grade).cast("double").alias("label")


def features_full(rows: DataFrame, features=FULL_FEATURES, keep=()) -> DataFrame:
    """Label and raw features as doubles, after the columns to ``keep``; a null raw feature counts as 0."""
    return rows.select(*keep, grade_label(), *[_raw_feature(f) for f in features])


def feature_ranges_wide(df: DataFrame, columns) -> DataFrame:
    """One row with min and max of every column (nulls ignored)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min__{c}"), F.max(c).alias(f"max__{c}")]
    return df.agg(*aggs)


def feature_ranges(df: DataFrame, columns) -> DataFrame:
    """(feature, min_value, max_value), one row per column, from one aggregation."""
    wide = feature_ranges_wide(df, columns)
    rows = [
        F.struct(F.lit(c).alias("feature"), F.col(f"min__{c}").cast("double").alias("min_value"),
                 F.col(f"max__{c}").cast("double").alias("max_value"))
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def minmax_apply(df: DataFrame, ranges_wide: DataFrame, columns) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column is left unchanged.

    ``ranges_wide`` is the one-row output of :func:`feature_ranges_wide`, so the
    fit and the apply can run on different tables.
    """
    joined = df.crossJoin(F.broadcast(ranges_wide))
    out = []
    for c in df.columns:
        if c in columns:
            lo, hi = F.col(f"min__{c}"), F.col(f"max__{c}")
            x = F.col(c).cast("double")
            out.append(F.when(hi == lo, x).otherwise((x - lo) / (hi - lo)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def minmax_scale(df: DataFrame, columns) -> DataFrame:
    """Fit ranges over ``df`` and rescale ``columns`` to [0, 1]."""
    return minmax_apply(df, feature_ranges_wide(df, columns), columns)


def vocabulary(vocab: DataFrame, value: str = "cuisine", slot: str = "slot") -> DataFrame:
    """One row holding the vocabulary as an array in slot order."""
    return vocab.agg(
        F.transform(F.array_sort(F.collect_list(F.struct(slot, value))), lambda s: s[value]).alias("_vocab")
    )


def features_cuisine(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Raw features without the code number, plus a fixed-width cuisine one-hot."""
    base = rows.select(grade_label(), *[_raw_feature(f) for f in CUISINE_FEATURES],
                       "cuisine_description")
    joined = base.crossJoin(F.broadcast(vocabulary(vocab)))
    return joined.select(
        "label", *CUISINE_FEATURES, C.one_hot("cuisine_description", "_vocab").alias("cuisine")
    )


def cuisine_one_hot(inspections: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every distinct cuisine value with its vocabulary slot (-1 if unknown) and one-hot."""
    values = inspections.select("cuisine_description").distinct()
    joined = values.crossJoin(F.broadcast(vocabulary(vocab)))
    pos = F.array_position(F.col("_vocab"), F.col("cuisine_description"))
    return joined.select(
        "cuisine_description",
        F.coalesce((pos - 1).cast("int"), F.lit(-1)).cast("int").alias("slot"),
        C.one_hot("cuisine_description", "_vocab").alias("one_hot"),
    )


def frequency_index(df: DataFrame, column: str, index_name: str) -> DataFrame:
    """(value, n_rows, index): index from 0 by descending count, ties by value ascending.

    Nulls are skipped.  The ranking runs over the distinct values only.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.orderBy(F.col("n_rows").desc(), F.col(column).asc())
    return counts.withColumn(index_name, (F.row_number().over(w) - 1).cast("int"))


def one_hot_encoding(df: DataFrame, column: str) -> DataFrame:
    """Frequency index and a one-hot of K - 1 slots (the last category is all zeros)."""
    idx = frequency_index(df, column, f"{column}_index" if column != "cuisine_description"
                          else "cuisine_index")
    name = idx.columns[-1]
    k = F.count(F.lit(1)).over(Window.partitionBy())
    with_k = idx.withColumn("_k", k)
    vec = F.transform(
        F.sequence(F.lit(0), F.col("_k") - 1),
        lambda i: F.when(i == F.col(name), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    vec = F.slice(vec, 1, F.col("_k") - 1)
    return with_k.select(column, "n_rows", name, vec.alias("one_hot"))


def string_index(df: DataFrame, column: str = "grade") -> DataFrame:
    """Labels indexed by descending frequency (ties by value), index as a double."""
    idx = frequency_index(df, column, "grade_index")
    return idx.select(column, "n_rows", F.col("grade_index").cast("double").alias("grade_index"))


def vector_index(df: DataFrame, features, max_categories: int = 4) -> DataFrame:
    """Which features have at most ``max_categories`` distinct values, and their categories.

    Distinct (feature, value) pairs are counted first; only features that
    qualify have their values collected, so a continuous feature never builds a
    large array.  Categories are ascending with 0.0 first when present.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                            for f in features])).alias("r")
    ).select("r.*").distinct()
    counts = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    small = counts.where(F.col("n_distinct") <= max_categories).select("feature")
    cats = long.join(small, "feature", "left_semi").groupBy("feature").agg(
        F.array_sort(F.collect_list("value")).alias("_vals")
    )
    zero_first = F.concat(
        F.filter("_vals", lambda v: v == 0.0), F.filter("_vals", lambda v: v != 0.0)
    )
    out = counts.join(cats, "feature", "left")
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    return out.select(
        "feature",
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        (F.col("n_distinct") <= max_categories).alias("is_categorical"),
        F.when(F.col("n_distinct") <= max_categories, zero_first).alias("categories"),
    ).orderBy(order)
