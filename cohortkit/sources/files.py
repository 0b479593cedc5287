"""Files on disk: headed CSV tables, CSV output, byte fingerprints and whole-file inputs.

Large CSV files are read with Spark's splittable CSV reader.  Small exports
with irregular layouts (a title line, NA tokens, ragged rows) can instead be
read whole into the landed-files shape, one row per file, and handled by
``cohortkit.sources.landed``; the same shape can be streamed from a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.cleaning import require_columns
from cohortkit.sources.landed import NULL_TOKENS

_CORRUPT = "_corrupt_record"


def read_csv_table(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """A headed CSV file or folder as text columns, NA tokens as null, required columns checked.

    Columns are bound by header name (``enforceSchema`` off), values are
    kept untrimmed, doubled quotes inside quoted fields are unescaped, and
    every value is read as text so that numbers such as phone numbers keep
    their exact spelling.  Raises ``MissingColumnsError`` naming any required
    column the header lacks.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    require_columns(df, required)
    tokens = list(null_tokens)
    return df.select(
        *[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in df.columns if c != _CORRUPT]
    )


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), replace: bool = False) -> None:
    """Write ``df`` to the folder ``path`` as headed CSV: ISO dates, empty fields for nulls, values untrimmed.

    ``order_by`` sorts the rows (range-partitioned, so part files follow the
    order); without it rows are written as they are partitioned.  An existing
    folder is an error unless ``replace`` is true.
    """
    if order_by:
        df = df.orderBy(*order_by)
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def fingerprint_paths(spark: SparkSession, path: str) -> DataFrame:
    """``(path, md5, n_bytes)`` for every file under ``path``, hashed from its bytes.

    Each file is read whole by the ``binaryFile`` source, which limits a file
    to 2 GiB; larger inputs are better fingerprinted as tables.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        "path", F.md5("content").alias("content_md5"), F.col("length").alias("n_bytes")
    )


def _landed_shape(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return df.select(
        F.xxhash64(path).alias("file_id"),
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as one row of (file_id, file_name, arrived_at, content).

    ``file_id`` is a hash of the file's path, ``arrived_at`` its modification
    time, ``content`` its whole text.
    """
    return _landed_shape(spark.read.text(path, wholetext=True))


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Files arriving in ``folder`` as a stream of landed-file rows, oldest first."""
    stream = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )
    return _landed_shape(stream)
