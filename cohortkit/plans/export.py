"""CSV text export of a cleaned table, in load order, with one header line.

The export is built as (line_no, line) rows so it can be checked, sorted and
written by Spark.  Line numbers come from ingest_seq without a global
single-task window: rows are bucketed by ingest_seq, bucket sizes are
summed into offsets over the (small) table of buckets, and each row adds
its rank within its bucket.  A bucket holds at most 2 ** ``bucket_bits``
rows because ingest_seq is unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.plans.cleaning import ROSTER_OUTPUT

CLEAN_ROSTER_CSV_COLUMNS = tuple(c for c in ROSTER_OUTPUT if c != "ingest_seq")
_NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(col: Column, data_type: T.DataType) -> Column:
    """One CSV field: dates as yyyy-MM-dd, numbers in decimal, null as empty, quoted when needed."""
    if isinstance(data_type, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(",", *[csv_field(F.col(c), types[c]) for c in columns])


def numbered_lines(df: DataFrame, order: str, columns: Sequence[str], bucket_bits: int = 20) -> DataFrame:
    """``(line_no, line)``: the header as line 1, then one line per row in ascending ``order``.

    ``order`` must be a unique integer column.
    """
    rows = df.select(F.col(order).alias("_seq"), csv_line(df, columns).alias("line")).withColumn(
        "_bucket", F.shiftright(F.col("_seq"), bucket_bits)
    )
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_seq")
    body = rows.join(offsets, "_bucket").select(
        (F.col("_offset") + F.row_number().over(within) + 1).cast("long").alias("line_no"), "line"
    )
    header = df.sparkSession.range(1).select(
        F.lit(1).cast("long").alias("line_no"), F.lit(",".join(columns)).alias("line")
    )
    return header.unionByName(body)


def write_csv_text(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write the lines in order to the folder ``path``: UTF-8 text, LF line ends.

    An existing folder is an error unless ``replace`` is true.
    """
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "overwrite" if replace else "errorifexists"
    ).option("lineSep", "\n").text(path)
