"""Exact, repeatable sampling and random splits.

``smallest_n`` keeps, per group, the first n rows in the order of a uniform
hash.  The obvious plans do not scale: a window over a few groups sorts each
group in one task, and a global sort with a large limit funnels rows into one
partition.  Instead:

1. rows are counted per (group, hash prefix bucket) -- at most
   groups x 16^prefix rows, a size bound independent of the data, so this
   small table is broadcast;
2. running counts over the buckets decide which buckets are kept whole and
   which single bucket per group holds the cut;
3. rows of whole buckets are kept as they are read, without a shuffle;
4. only rows of the cut bucket are ranked, by (hash, full row).  Identical ones
   are first collapsed with their copy count, and each distinct row is emitted
   as many times as its copies allow.

The hash is uniform, so a cut bucket holds about 1/16^prefix of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.sources.schemas import LINKED_COLUMNS

# Columns whose md5 orders the balanced sample, in this order, after the seed.
BALANCE_HASH_COLUMNS = (
    "phone", "name", "address", "listing_name", "inspection_date", "inspection_type",
    "critical_flag",
)


def smallest_n(df: DataFrame, n: Column, order_key: Column, group_cols: list[str],
               prefix_chars: int = 4) -> DataFrame:
    """Per group, the first ``n`` rows by (``order_key``, full row ascending, nulls first).

    ``order_key`` must be a lower-case hex string (such as an md5) whose
    leading ``prefix_chars`` characters are uniform.  ``n`` is a column
    expression evaluated against the per-group counts table (which has the
    group columns and ``_group_rows``), so it may depend on the data.
    Repeated rows may be returned more than once, never more often than they
    occur.
    """
    row_cols = df.columns
    keyed = df.withColumn("_h", order_key).withColumn(
        "_bucket", F.substring("_h", 1, prefix_chars)
    )
    buckets = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    w_cum = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_all = Window.partitionBy(*group_cols)
    plan = buckets.withColumn("_cum", F.sum("_in_bucket").over(w_cum)).withColumn(
        "_group_rows", F.sum("_in_bucket").over(w_all)
    )
    plan = plan.withColumn("_n", n.cast("bigint"))
    plan = plan.withColumn("_before", F.col("_cum") - F.col("_in_bucket"))
    plan = plan.where(F.col("_before") < F.col("_n")).select(
        *group_cols, "_bucket", (F.col("_cum") <= F.col("_n")).alias("_whole"),
        (F.col("_n") - F.col("_before")).alias("_need"),
    )
    # The plan has at most one row per (group, bucket): bounded by
    # groups x 16^prefix_chars, so it is broadcast.  Callers keep the number
    # of groups small (three grades for the balanced sample).
    cands = keyed.join(F.broadcast(plan), [*group_cols, "_bucket"], "inner")
    whole = cands.where(F.col("_whole")).select(*row_cols)
    cut = cands.where(~F.col("_whole")).groupBy(*row_cols, "_h", "_bucket", "_need").agg(F.count(F.lit(1)).alias("_copies"))
    order = [F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in row_cols]
    w_rank = Window.partitionBy(*group_cols, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = cut.withColumn("_upto", F.sum("_copies").over(w_rank))
    partial = ranked.select(
        *row_cols,
        F.least(F.col("_copies"), F.col("_need") - (F.col("_upto") - F.col("_copies"))).alias("_take"),
    ).where(F.col("_take") > 0)
    return whole.unionByName(repeat_rows(partial, "_take"))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Emit each row ``count_col`` times (the column is dropped).

    Two nested explodes keep every generated array at most ``chunk`` long, so
    a row standing for millions of copies never builds one huge array.
    """
    cols = [c for c in df.columns if c != count_col]
    cnt = F.col(count_col).cast("bigint")
    n_chunks = F.floor((cnt + (chunk - 1)) / chunk).cast("bigint")
    outer = df.where(cnt > 0).select(
        *cols, cnt.alias("_cnt"), F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("_chunk")
    )
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_cnt") - F.col("_chunk") * chunk)
    return outer.select(*cols, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_x")).drop("_x")


def prefix_for_rows(rows: int, rows_per_bucket: int = 2048, max_chars: int = 4) -> int:
    """Hash-prefix length giving about ``rows_per_bucket`` rows per bucket.

    Capped at ``max_chars`` so the broadcast bucket plan stays within
    groups x 16^max_chars rows (65,536 buckets per group at 4); at that cap a
    group of 10^10 rows still cuts inside a bucket of about 150,000 rows.
    """
    chars = 1
    while chars < max_chars and rows > rows_per_bucket * 16 ** chars:
        chars += 1
    return chars


def balance_hash(seed: str = "42") -> Column:
    """md5 of the seed and the identifying columns, '|'-joined, nulls skipped."""
    parts = [F.lit(seed)] + [F.col(c) for c in BALANCE_HASH_COLUMNS]
    parts += [F.coalesce(F.col("violation_code"), F.lit("")),
              F.coalesce(F.col("score").cast("string"), F.lit(""))]
    return F.md5(F.concat_ws("|", *parts))


def balanced_sample(graded: DataFrame, seed: str = "42", minority: str = "C",
                    classes=C.GRADES, prefix_chars: int = 4) -> DataFrame:
    """Equal-size samples of each class, then rows without price or score dropped.

    n is the number of rows of the ``minority`` class; each class keeps its
    first min(n, size) rows in the order of :func:`balance_hash`.  Any
    ``prefix_chars`` gives the same rows; :func:`prefix_for_rows` picks one
    suited to the input size.
    """
    rows = graded.where(F.col("grade").isin(*classes)).select(*LINKED_COLUMNS)
    # n is the minority class size, taken from the per-class counts so that
    # it stays inside the plan: the max over the minority's buckets of
    # _group_rows, spread to every class by a window over the small plan.
    n = F.max(F.when(F.col("grade") == minority, F.col("_group_rows"))).over(Window.partitionBy())
    sample = smallest_n(rows, F.coalesce(n, F.lit(0)), balance_hash(seed), ["grade"], prefix_chars)
    return sample.dropna(subset=["price", "score"])


def first_n(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in a given order (a top-n, planned as a bounded sort per task)."""
    return df.orderBy(*order).limit(n)


def file_row_hash(seed: int):
    """A seeded hash of each row's place in the files it was read from, however they are split into tasks.

    Files in different partition folders may share a name, so the folders count, too.
    """
    file = F.regexp_extract("_metadata.file_path", r"([^/=]+=[^/]*/)*[^/]+$", 0)
    return F.xxhash64(F.lit(str(seed)), file, F.col("_metadata.row_index"))


def sample_exact(df: DataFrame, n: int, seed: int, draw=None) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, every subset equally likely.

    Each row gets an independent uniform number and the n smallest are kept.
    ``draw`` gives the numbers: :func:`file_row_hash` for tables read from
    files, which repeats for any split.  Without it a seeded generator draws,
    which repeats only for the same partitions.  Keeping n rows is the
    point of the operator; for large n use :func:`smallest_n` with a hash key.
    """
    return df.withColumn("_u", F.rand(seed) if draw is None else draw).orderBy("_u").limit(n).drop("_u")


def train_test_split(df: DataFrame, train_weight: float = 0.7, seed: int = 42,
                     column: str = "split", keys=None, draw=None) -> DataFrame:
    """Label each row 'train' with probability ``train_weight``, else 'test'.

    Without ``keys`` every row draws independently: from ``draw``, a column of
    hashes such as :func:`file_row_hash`, or else from a seeded generator.
    With ``keys`` the draw is a seeded hash of those columns, so rows sharing
    them (one inspection, say) fall on the same side, and the split does not
    depend on how the input is partitioned.
    """
    if keys or draw is not None:
        h = F.xxhash64(F.lit(str(seed)), *[F.col(k) for k in keys]) if keys else draw
        u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    else:
        u = F.rand(seed)
    return df.withColumn(column, F.when(u < train_weight, F.lit("train")).otherwise(F.lit("test")))
