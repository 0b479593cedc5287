"""Files landed in the inbox, stored one file per row with their full text.

These functions recognise which table a file holds, parse its CSV records,
fingerprint its bytes and pick the files that still need processing.  They
work on the landed-files table as a DataFrame, so many files are handled in
parallel; a file's own text is a single value and stays within one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.common import decimal_number, whole_number
from cohortkit.functions.dates import parse_timestamp
from cohortkit.operators.dedup import first_per_group
from cohortkit.sources.schemas import TABLE_SCHEMAS

#: What becomes of a landed file.
PROCESSED = "processed"
SKIPPED = "skipped_duplicate"
REJECTED = "rejected"

# Required header columns of each table, in the order files are matched against them.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "fellows_cohort": (
        "fellow_id",
        "state",
        "alc_code",
        "cohort_number",
        "track",
        "enrollment_date",
        "completion_status",
        "certification_status",
    ),
    "reflection_survey": ("fellow_id", "week", "response_timestamp", "survey_score", "phone_number", "email"),
    "alc_weekly_log": (
        "alc_code",
        "week_number",
        "state",
        "geopolitical_zone",
        "fellows_present",
        "sessions_held",
        "facilitator_name",
        "data_quality_flag",
    ),
    "employer_engagement": (
        "employer_name",
        "sector",
        "state",
        "geopolitical_zone",
        "engagement_type",
        "engagement_date",
        "alc_code",
        "fellows_referred",
    ),
}
# Columns a table's files may carry besides the required ones.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "fellows_cohort": ("first_name", "last_name", "phone_number"),
}
# Text values read as missing: the default NA tokens of common CSV readers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# One CSV field after its separating comma: any mix of plain text and quoted parts, up to the next
# comma outside quotes.  Possessive repeats keep long fields off the stack.  Records are matched with
# a comma prepended, so every field, even an empty first one, is a non-empty match.
_CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_HUGE = 1 << 30


def _first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def _after_first_line(text: Column) -> Column:
    pos = F.instr(text, "\n")
    return F.when(pos > 0, F.substr(text, pos + 1, F.lit(_HUGE))).otherwise(F.lit(""))


def with_header(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``header_line`` (1, 2 after a title line, null for empty text), ``has_title`` and ``header_fields``.

    A first line with at most one non-empty comma-separated field is a title.
    """
    text = F.col(content)
    line1 = _first_line(text)
    line2 = _first_line(_after_first_line(text))
    titled = F.size(F.filter(F.split(line1, ",", -1), lambda f: f != "")) <= 1
    header_line = F.when(text == "", F.lit(None)).when(titled, F.lit(2)).otherwise(F.lit(1))
    header = F.when(header_line == 2, line2).when(header_line == 1, line1)
    return files.withColumn("header_line", header_line.cast("int")).withColumns(
        {
            "has_title": F.coalesce(F.col("header_line") == 2, F.lit(False)),
            "header_fields": F.split(header, ",", -1),
        }
    )


def kind_of(header_fields: Column, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> Column:
    """The first table whose required columns all appear among ``header_fields``; null if none."""
    kind = F.lit(None).cast("string")
    for name, cols in reversed(list(required.items())):
        needed = F.array(*[F.lit(c) for c in cols])
        kind = F.when(F.size(F.array_except(needed, header_fields)) == 0, F.lit(name)).otherwise(kind)
    return F.when(header_fields.isNotNull(), kind)


def detect_file_kind(files: DataFrame) -> DataFrame:
    """Which table each landed file holds, from its header, and whether a title line precedes it."""
    headed = with_header(files)
    return headed.select(
        "file_id", kind_of(F.col("header_fields")).alias("kind"), "header_line", "has_title"
    )


def check_required_columns(files: DataFrame) -> DataFrame:
    """For files named ``<table>_...``: required columns the header lacks and extra columns it adds."""
    headed = with_header(files)
    expected = F.lit(None).cast("string")
    for name in reversed(list(REQUIRED_COLUMNS)):
        expected = F.when(F.col("file_name").startswith(name + "_"), F.lit(name)).otherwise(expected)
    headed = headed.withColumn("expected_kind", expected).where(F.col("expected_kind").isNotNull())
    header = F.coalesce(F.col("header_fields"), F.array().cast("array<string>"))
    missing = F.lit(None)
    extra = F.lit(None)
    for name, cols in REQUIRED_COLUMNS.items():
        needed = F.array(*[F.lit(c) for c in cols])
        allowed = F.array(*[F.lit(c) for c in cols + OPTIONAL_COLUMNS.get(name, ())])
        is_kind = F.col("expected_kind") == name
        missing = F.when(is_kind, F.array_except(needed, header)).otherwise(missing)
        extra = F.when(is_kind, F.array_except(header, allowed)).otherwise(extra)
    return headed.select(
        "file_id",
        "expected_kind",
        F.array_sort(missing).alias("missing_columns"),
        F.array_sort(extra).alias("extra_columns"),
        ((F.size(missing) == 0) & (F.col("content") != "")).alias("ok"),
    )


def file_fingerprint(files: DataFrame) -> DataFrame:
    """MD5, byte size and line count of every file, and how many files share its bytes."""
    text = F.col("content")
    lf = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    n_lines = F.when(text == "", F.lit(0)).otherwise(lf + F.when(text.endswith("\n"), 0).otherwise(1))
    prints = files.select(
        "file_id",
        F.md5(text).alias("content_md5"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        n_lines.cast("long").alias("n_lines"),
    )
    copies = prints.groupBy("content_md5").agg(F.count(F.lit(1)).alias("copies"))
    return prints.join(copies, "content_md5").select("file_id", "content_md5", "n_bytes", "n_lines", "copies")


def skip_processed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose content no ledger entry has seen, one per distinct content (first arrival wins)."""
    fresh = files.select("file_id", "arrived_at", F.md5("content").alias("content_md5")).join(
        ledger.select("content_md5").distinct(), "content_md5", "left_anti"
    )
    first = first_per_group(
        fresh, ["content_md5"], [F.col("arrived_at"), F.col("file_id")], keep=["file_id", "arrived_at"]
    )
    return first.select("file_id", "content_md5", "arrived_at")


def record_count(lines: Column) -> Column:
    """The number of records in a file's lines after the header, counted as ``csv_records`` splits them."""

    def step(state: Column, line: Column) -> Column:
        quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
        begins = ~state["open"] & (line != "")
        return F.struct((state["open"] != (quotes % 2 == 1)).alias("open"), (state["n"] + begins.cast("int")).alias("n"))

    return F.aggregate(lines, F.struct(F.lit(False).alias("open"), F.lit(0).alias("n")), step, lambda state: state["n"])


def file_statuses(files: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """``files`` with their ``content_md5``, ``kind``, ``status``, ``error`` and ``rows_in``.

    A file is ``skipped_duplicate`` if ``known_hashes`` has its content or an
    earlier file with the same content is processed, ``rejected`` if its name
    does not end in .csv, its columns fit no table or no record follows its
    header, which ``error`` tells, and else ``processed``.
    """
    headed = with_header(files).withColumn("kind", kind_of(F.col("header_fields")))
    lines = F.split("content", "\n", -1)
    after_header = F.slice(lines, F.coalesce(F.col("header_line"), F.lit(0)) + 1, F.size(lines))
    facts = headed.select(
        *files.columns,
        "kind",
        F.md5("content").alias("content_md5"),
        F.when(F.col("header_line").isNotNull(), record_count(after_header)).otherwise(F.lit(0)).alias("_records"),
    ).withColumn(
        "error",
        F.when(~F.lower("file_name").endswith(".csv"), F.lit("unsupported_extension"))
        .when(F.col("kind").isNull(), F.lit("unrecognised_columns"))
        .when(F.col("_records") == 0, F.lit("no_records")),
    )
    known = known_hashes.select("content_md5").distinct().withColumn("_known", F.lit(True))
    order = F.struct("arrived_at", "file_id")
    first_valid = facts.where(F.col("error").isNull()).groupBy("content_md5").agg(F.min(order).alias("_first"))
    decided = facts.join(known, "content_md5", "left").join(first_valid, "content_md5", "left")
    seen = F.coalesce("_known", F.lit(False)) | F.coalesce(order > F.col("_first"), F.lit(False))
    status = F.when(seen, SKIPPED).when(F.col("error").isNotNull(), REJECTED).otherwise(PROCESSED)
    return decided.withColumn("status", status).select(
        *files.columns,
        "content_md5",
        "kind",
        "status",
        F.when(F.col("status") == REJECTED, F.col("error")).alias("error"),
        F.when(F.col("status") == PROCESSED, F.col("_records")).cast("int").alias("rows_in"),
    )


def typed_fields(kind: str) -> list[Column]:
    """The columns of the table ``kind`` that a file can state, read from a record's ``fields``; absent ones are null."""
    read = {"int": whole_number, "double": decimal_number, "timestamp_ntz": parse_timestamp, "string": lambda field: field}
    columns = (column.split() for column in TABLE_SCHEMAS[kind].split(", "))
    return [read[t](F.col("fields")[name]).alias(name) for name, t in columns if name not in ("ingest_seq", "received_at")]


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_fields(record: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """A record's fields: split at commas outside quotes, unquoted, NA tokens as null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD), 1)
    tokens = F.array(*[F.lit(t) for t in null_tokens])
    return F.transform(
        raw, lambda f: F.when(F.array_contains(tokens, _unquote(f)), F.lit(None)).otherwise(_unquote(f))
    )


def csv_records(files: DataFrame) -> DataFrame:
    """Records after each file's header: lines joined while a double quote is open, empty records skipped.

    Returns ``file_id``, ``line_no`` (line of the record's first character),
    ``record`` and ``open_quote`` (the record ran to the end with a quote open).
    Lines are numbered per file and regrouped with a running quote count,
    which needs the lines of one file together; a file's text is a single
    value, so this never gathers more than one file in a task.
    """
    lines = files.select(
        "file_id", "header_line", F.posexplode(F.split("content", "\n", -1)).alias("pos", "line")
    ).where(F.col("pos") + 1 > F.col("header_line"))
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    w = Window.partitionBy("file_id").orderBy("pos")
    before = F.coalesce(F.sum("_q").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = lines.withColumn("_q", quotes).withColumn("_start", (F.pmod(before, 2) == 0).cast("int"))
    numbered = starts.withColumn("_rec", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    records = numbered.groupBy("file_id", "_rec").agg(
        F.min("pos").alias("_first"),
        F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("_lines"),
        F.sum("_q").alias("_quotes"),
    )
    return records.select(
        "file_id",
        (F.col("_first") + 1).cast("int").alias("line_no"),
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record"),
        (F.pmod(F.col("_quotes"), 2) == 1).alias("open_quote"),
    ).where(F.col("record") != "")


def parse_landed_records(files: DataFrame) -> DataFrame:
    """Every record of every landed CSV file of a known kind, keyed by its header names.

    ``well_formed`` is false when a record's field count differs from the
    header's; ``fields`` maps header name i to field i up to the smaller count
    (a repeated header name keeps its first field).  ``values`` has all fields.
    """
    headed = with_header(files).withColumn("kind", kind_of(F.col("header_fields")))
    csv = headed.where(F.col("kind").isNotNull() & F.lower("file_name").endswith(".csv"))
    records = csv_records(csv.select("file_id", "header_line", "content"))
    parsed = records.join(csv.select("file_id", "kind", "header_fields"), "file_id").withColumn(
        "_fields", csv_fields(F.col("record"))
    )
    n = F.least(F.size("_fields"), F.size("header_fields"))
    keys = F.slice("header_fields", 1, n)
    vals = F.slice("_fields", 1, n)
    pairs = F.arrays_zip(keys.alias("k"), vals.alias("v"))
    first_keys = F.filter(pairs, lambda e, i: F.array_position(keys, e["k"]) == i + 1)
    return parsed.select(
        "file_id",
        "line_no",
        "kind",
        F.size("_fields").cast("int").alias("field_count"),
        (F.size("_fields") == F.size("header_fields")).alias("well_formed"),
        F.map_from_entries(first_keys).alias("fields"),
        F.col("_fields").alias("values"),
        "open_quote",
    )


def parse_landed_csv(files: DataFrame) -> DataFrame:
    """``parse_landed_records`` without the plain values and the quote diagnostics."""
    return parse_landed_records(files).drop("values", "open_quote")


def parse_errors(parsed: DataFrame) -> DataFrame:
    """Files with records that could not be parsed cleanly: wrong field counts or an unclosed quote."""
    return (
        parsed.groupBy("file_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(~F.col("well_formed")).alias("malformed_records"),
            F.count_if(F.col("open_quote")).alias("unclosed_quotes"),
            F.min(F.when(~F.col("well_formed") | F.col("open_quote"), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
        .where((F.col("malformed_records") > 0) | (F.col("unclosed_quotes") > 0))
    )
