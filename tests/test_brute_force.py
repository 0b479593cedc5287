"""Queries without reference SQL, checked against plain-Python versions or their stated laws."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans.contacts import contact_pairs
from cohortkit.sources.landed import NULL_TOKENS, REQUIRED_COLUMNS
from cohortkit.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for key, fid in pairs:
        by_key.setdefault(key, []).append(fid)
        parent.setdefault(fid, fid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for fid in parent:
        groups.setdefault(find(fid), []).append(fid)
    return {(m, min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}


def test_link_fellow_identities_matches_union_find(spark, tables_dir):
    t = Tables(spark, tables_dir)
    pairs = [
        ((r.contact_type, r.contact), r.fellow_id)
        for r in contact_pairs(t.roster, t.survey).distinct().collect()
    ]
    got = {tuple(r) for r in jobs.link_fellow_identities(spark, tables_dir).collect()}
    assert got == _components(pairs)


def test_link_fellow_identities_follows_long_chains(spark):
    # A chain of 40 ids where each neighbour pair shares one made-up phone number.
    rows = [(f"FLW-{i:08d}", f"080{i:08d}") for i in range(40)] + [
        (f"FLW-{i + 1:08d}", f"080{i:08d}") for i in range(40)
    ]
    roster = spark.createDataFrame(rows, "fellow_id string, phone_number string")
    survey = spark.createDataFrame([], "fellow_id string, phone_number string, email string")
    from cohortkit.plans.contacts import link_fellow_identities

    out = link_fellow_identities(roster, survey).collect()
    assert len(out) == 41
    assert {r.group_id for r in out} == {"FLW-00000000"}
    assert {r.group_size for r in out} == {41}


def _reference_records(content, header_line):
    lines = content.split("\n")
    records, current, start, quotes = [], None, None, 0
    for i, line in enumerate(lines, start=1):
        if i <= header_line:
            continue
        if current is None:
            current, start, quotes = line, i, line.count('"')
        else:
            current += "\n" + line
            quotes += line.count('"')
        if quotes % 2 == 0:
            records.append((start, current))
            current = None
    if current is not None:
        records.append((start, current))
    return [(s, r) for s, r in records if r != ""]


def _reference_fields(record):
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j = i + 1
            while j < n:
                if record[j] == '"' and j + 1 < n and record[j + 1] == '"':
                    j += 2
                elif record[j] == '"':
                    break
                else:
                    j += 1
            if j < n and (j + 1 == n or record[j + 1] == ","):
                fields.append(record[i + 1 : j].replace('""', '"'))
                i = j + 1
            else:
                k = record.find(",", i)
                k = n if k < 0 else k
                fields.append(record[i:k])
                i = k
        else:
            k = record.find(",", i)
            k = n if k < 0 else k
            fields.append(record[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return [None if f in NULL_TOKENS else f for f in fields]


def test_parse_landed_csv_matches_plain_parser(spark, tables_dir):
    files = Tables(spark, tables_dir).landed_files.collect()
    expected = set()
    for f in files:
        text = f.content
        if text == "":
            continue
        first, _, rest = text.partition("\n")
        title = len([x for x in first.split(",") if x != ""]) <= 1
        header_line = 2 if title else 1
        header = (rest.partition("\n")[0] if title else first).split(",")
        kind = next((k for k, cols in REQUIRED_COLUMNS.items() if set(cols) <= set(header)), None)
        if kind is None or not f.file_name.lower().endswith(".csv"):
            continue
        for line_no, record in _reference_records(text, header_line):
            fields = _reference_fields(record)
            mapping = {}
            for name, value in zip(header, fields):
                mapping.setdefault(name, value)
            expected.add(
                (f.file_id, line_no, kind, len(fields), len(fields) == len(header), tuple(sorted(mapping.items())))
            )
    got = {
        (r.file_id, r.line_no, r.kind, r.field_count, r.well_formed, tuple(sorted(r.fields.items())))
        for r in jobs.parse_landed_csv(spark, tables_dir).collect()
    }
    assert got == expected


def test_approx_quantiles_meet_rank_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    from cohortkit.plans.fellows import scored_responses

    t = Tables(spark, tables_dir)
    scores = {}
    for r in scored_responses(t.roster, t.survey).select("track", "survey_score").collect():
        scores.setdefault(r.track, []).append(r.survey_score)
    for r in jobs.approx_score_quantiles_by_track(spark, tables_dir).collect():
        values = scores[r.track]
        n = len(values)
        assert r.n == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_approx_distinct_respondents_within_bounds(spark, tables_dir):
    t = Tables(spark, tables_dir)
    exact = {
        r.week: r.n
        for r in t.survey.where("week is not null")
        .groupBy("week")
        .agg(F.count_distinct("fellow_id").alias("n"))
        .collect()
    }
    got = {r.week: r.respondents for r in jobs.approx_distinct_respondents_by_week(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for week, n in exact.items():
        if n < 100:
            assert got[week] == n
        else:
            assert abs(got[week] - n) <= 0.05 * n


def test_dropout_risk_scores_law(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    scores = jobs.dropout_risk_scores(spark, tables_dir).cache()
    t = Tables(spark, tables_dir)
    assert scores.count() == t.roster.where("fellow_id is not null").select("fellow_id").distinct().count()
    assert scores.where("risk_score < 0 or risk_score > 1 or risk_score is null").count() == 0
    holdout = scores.where("in_holdout and label is not null").withColumn("label", F.col("label").cast("double"))
    if holdout.count() >= 500:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(holdout)
        assert auc >= 0.68
