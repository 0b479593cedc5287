"""CSV export: field quoting, dates, and line numbers across many sequence buckets."""

import datetime as dt
import os

from cohortkit.plans.export import numbered_lines, write_csv_text


def test_line_numbers_span_buckets(spark):
    # Sparse, unordered made-up sequence numbers spread over many small buckets.
    seqs = [97, 3, 1000, 4, 5, 64, 65, 2, 999, 12]
    df = spark.createDataFrame([(s, f"v{s}") for s in seqs], "seq long, v string").repartition(3)
    lines = sorted(tuple(r) for r in numbered_lines(df, "seq", ["v"], bucket_bits=2).collect())
    expected = [(1, "v")] + [(i + 2, f"v{s}") for i, s in enumerate(sorted(seqs))]
    assert lines == expected


def test_fields_are_quoted_and_dates_iso(spark):
    df = spark.createDataFrame(
        [(1, 'say "hi"', "a,b", dt.date(2024, 3, 5), None, 7), (2, "line\nbreak", "plain", None, "", None)],
        "seq long, a string, b string, d date, e string, n int",
    )
    lines = [r.line for r in sorted(numbered_lines(df, "seq", ["a", "b", "d", "e", "n"]).collect())]
    assert lines == ["a,b,d,e,n", '"say ""hi""","a,b",2024-03-05,,7', '"line\nbreak",plain,,,']


def test_written_text_keeps_line_order(spark, scratch):
    df = spark.createDataFrame([(s, f"r{s}") for s in range(50, 0, -1)], "seq long, v string")
    out = os.path.join(scratch, "csv")
    write_csv_text(numbered_lines(df, "seq", ["v"], bucket_bits=3), out)
    text = "".join(
        open(os.path.join(out, name), encoding="utf-8").read() for name in sorted(os.listdir(out)) if name.startswith("part-")
    )
    assert text.split("\n")[:-1] == ["v"] + [f"r{s}" for s in range(1, 51)]
