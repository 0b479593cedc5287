"""Deduplication operators built on aggregation, not on per-key windows.

Keeping "the first row" of every group is written as ``min(struct(order...,
row...))`` inside ``groupBy``.  Spark computes it with partial aggregation
before the shuffle, so a key that holds a third of all rows (a shared kiosk
account, a test fellow, the null id) is reduced to one row per map task
instead of landing whole in a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.common import as_col


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys`` group: the row that sorts first by ``order``.

    ``order`` is compared left to right with nulls first, so put a tie-breaker
    such as a unique sequence number last.  ``keep`` names the columns returned
    besides the keys (default: all).  ``count_as`` adds the group's row count.
    Null keys form a group of their own, as in SQL ``GROUP BY``.
    """
    keys = list(keys)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    fields = [as_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in keep]
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in keep]
    if count_as:
        out.append(F.col(count_as))
    ordered = [c for c in df.columns if c in set(keys) | set(keep)]
    return grouped.select(*out).select(*ordered, *([count_as] if count_as else []))


def drop_exact_duplicates(
    df: DataFrame,
    seq: str = "ingest_seq",
    compare: Sequence[str] | None = None,
    copies_as: str | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``seq`` among rows equal in ``compare``.

    ``compare`` defaults to every column except ``seq``; nulls compare equal
    and text compares exactly.  When ``compare`` is a subset, the other
    columns come from the kept row.
    """
    compare = list(compare if compare is not None else [c for c in df.columns if c != seq])
    rest = [c for c in df.columns if c not in compare]
    types = {f.name: f.dataType for f in df.schema.fields}
    if seq in rest and all(_fixed_width(types[c]) for c in rest):
        # Fixed-width buffers let Spark use hash aggregation instead of sorting.
        aggs = [F.min(seq).alias(seq)] + [F.min_by(c, seq).alias(c) for c in rest if c != seq]
        if copies_as:
            aggs.append(F.count(F.lit(1)).alias(copies_as))
        out = df.groupBy(*compare).agg(*aggs)
        return out.select(*df.columns, *([copies_as] if copies_as else []))
    return first_per_group(df, compare, [F.col(seq)], keep=rest, count_as=copies_as)


def _fixed_width(data_type: T.DataType) -> bool:
    return isinstance(
        data_type,
        (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
         T.DateType, T.TimestampType, T.TimestampNTZType),
    )


def earliest_per_key(
    df: DataFrame,
    key: str,
    when: Column,
    seq: str = "ingest_seq",
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Per ``key``, the row with the earliest ``when`` (null before any value), then smallest ``seq``."""
    order = [when.isNotNull(), when, F.col(seq)]
    return first_per_group(df, [key], order, keep=keep, count_as=count_as)
