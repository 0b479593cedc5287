"""Generic operators against plain-Python versions on small made-up tables with odd rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.operators.dedup import drop_exact_duplicates, earliest_per_key, first_per_group
from cohortkit.operators.ranking import rank_desc, rank_desc_bounded, top_k_per_group

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None, "a "]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=0,
    max_size=25,
)


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, k, d, v) for i, (k, d, v) in enumerate(rows)], "seq long, k string, d int, v string"
    )


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_earliest_per_key_matches_python(spark, rows):
    got = {r.k: (r.seq, r.n) for r in earliest_per_key(_frame(spark, rows), "k", F.col("d"), seq="seq", count_as="n").collect()}
    want = {}
    for i, (k, d, _) in enumerate(rows):
        key = (d is not None, d if d is not None else 0, i)
        if k not in want or key < want[k][0]:
            want[k] = (key, want.get(k, (None, 0))[1])
        want[k] = (want[k][0], want[k][1] + 1)
    assert got == {k: (v[0][2], v[1]) for k, v in want.items()}


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_drop_exact_duplicates_matches_python(spark, rows):
    got = sorted(tuple(r) for r in drop_exact_duplicates(_frame(spark, rows), seq="seq", copies_as="c").collect())
    first, count = {}, {}
    for i, row in enumerate(rows):
        first.setdefault(row, i)
        count[row] = count.get(row, 0) + 1
    assert got == sorted((first[r], *r, count[r]) for r in first)


def test_first_per_group_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, "y"), (3, "k", "z")], "seq long, k string, v string")
    got = sorted((r.k or "", r.v) for r in first_per_group(df, ["k"], [F.col("seq")]).collect())
    assert got == [("", "x"), ("k", "z")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 12.5, 50.0, 66.67, 100.0])), max_size=30))
def test_bounded_rank_equals_window_rank(spark, rates):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rates)], "id long, rate double")
    a = {r.id: r.rk for r in rank_desc(df, "rate", "rk").collect()}
    b = {r.id: r.rk for r in rank_desc_bounded(df, "rate", "rk").collect()}
    assert a == b


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "cold", None]), st.one_of(st.none(), st.integers(-2, 3))),
        max_size=40,
    ),
    st.integers(min_value=1, max_value=4),
)
def test_top_k_per_group_matches_python(spark, rows, k):
    # Most rows fall in one group, and few buckets force several candidates per bucket.
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = sorted((r.g or "", r.rank, r.id) for r in top_k_per_group(df, ["g"], order, k, "rank", buckets=3).collect())
    groups = {}
    for i, (g, v) in enumerate(rows):
        groups.setdefault(g, []).append((v is None, -(v or 0), i))
    want = sorted((g or "", n + 1, key[2]) for g, keys in groups.items() for n, key in enumerate(sorted(keys)[:k]))
    assert got == want
