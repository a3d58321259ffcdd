"""Order-dependent helpers that stay parallel when one key holds a large share of rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in one
task.  Here the window is partitioned by (key, time bucket) instead, so a hot key
is spread over as many tasks as it has buckets.  The only rows that need data
from outside their bucket are the first ones of each bucket; they take it from a
per-(key, bucket) summary, one row per bucket, whose own window runs over the
buckets of a key (bounded by the time span, not by the row count).

Keys are combined into one struct column, whose equality treats null fields as
equal, so null key values are kept as values of their own and the stitching
join is a plain equi-join on (key, bucket): it reuses the window's partitioning
instead of shuffling the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, BUCKET = "__key", "__bucket"


def keyed(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Add the combined key and the time bucket used by the helpers below."""
    return df.withColumn(KEY, F.struct(*keys)).withColumn(BUCKET, bucket)


def _ensure(df: DataFrame, keys: list[str] | None, bucket: Column | None) -> tuple[DataFrame, bool]:
    if KEY in df.columns and BUCKET in df.columns:
        return df, False
    return keyed(df, keys, bucket), True


def _finish(out: DataFrame, added: bool) -> DataFrame:
    return out.drop(KEY, BUCKET) if added else out


def with_previous(
    df: DataFrame,
    keys: list[str] | None,
    order: list[str],
    carry: list[str],
    bucket: Column | None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the
    same key in ``order`` order (null on a key's first row).

    ``bucket`` must be non-decreasing in ``order`` within a key (e.g. the hour of an
    event-time column that leads ``order``).  Pass ``keys=None, bucket=None`` on a
    frame already prepared with ``keyed`` to keep its partitioning across steps.
    """
    df, added = _ensure(df, keys, bucket)
    within = Window.partitionBy(KEY, BUCKET).orderBy(*order)
    fields = list(dict.fromkeys(order + carry))
    local = df.select(
        "*",
        F.row_number().over(within).alias("__pos"),
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in carry],
    )
    last = df.groupBy(KEY, BUCKET).agg(F.max(F.struct(*fields)).alias("__last"))
    across = Window.partitionBy(KEY).orderBy(BUCKET)
    carried = last.select(KEY, BUCKET, F.lag("__last").over(across).alias("__carry"))
    joined = local.join(carried, [KEY, BUCKET], "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("__pos") == 1, F.col(f"__carry.{c}")).otherwise(F.col(f"__lag_{c}")).alias(prefix + c)
            for c in carry
        ],
    )
    return _finish(out, added)


_LOCAL = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    return F.greatest(local, carry) if kind == "max" else F.least(local, carry)


def with_running(
    df: DataFrame,
    keys: list[str] | None,
    order: list[str],
    specs: list[tuple[str, Column, str]],
    bucket: Column | None,
    backward: bool = False,
) -> DataFrame:
    """Add running aggregates over this and all earlier rows of the key, or all later ones if ``backward``.

    ``specs`` are (output name, value column, kind) with kind ``sum``, ``max`` or
    ``min``.  Each is computed per (key, bucket) and combined with the aggregate
    of the key's earlier buckets, taken from a one-row-per-bucket summary, so no
    task ever sorts a whole key.
    """
    df, added = _ensure(df, keys, bucket)
    # A frame that ends at the last row is evaluated anew for each row, so later rows are made earlier ones.
    sorted_by = [F.col(c).desc() if backward else F.col(c).asc() for c in (*order, BUCKET)]
    within = Window.partitionBy(KEY, BUCKET).orderBy(*sorted_by[:-1]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"__v{i}" for i in range(len(specs))]
    valued = df.select("*", *[v.alias(n) for n, (_, v, _) in zip(names, specs)])
    local = valued.select(
        "*", *[_LOCAL[kind](n).over(within).alias(f"{n}_local") for n, (_, _, kind) in zip(names, specs)]
    )
    per_bucket = valued.groupBy(KEY, BUCKET).agg(
        *[_LOCAL[kind](n).alias(f"{n}_bucket") for n, (_, _, kind) in zip(names, specs)]
    )
    earlier = Window.partitionBy(KEY).orderBy(sorted_by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        KEY,
        BUCKET,
        *[_LOCAL[kind](f"{n}_bucket").over(earlier).alias(f"{n}_carry") for n, (_, _, kind) in zip(names, specs)],
    )
    joined = local.join(carried, [KEY, BUCKET], "left")
    out = joined.select(
        *df.columns,
        *[
            _combine(kind, F.col(f"{n}_local"), F.col(f"{n}_carry")).alias(out)
            for n, (out, _, kind) in zip(names, specs)
        ],
    )
    return _finish(out, added)

