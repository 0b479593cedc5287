"""Fellows' outcomes without personal data, for research."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.cleaning import clean_roster_earliest

#: Fellows that must share a released state, track and cohort.
LEAST_GROUP = 5


def pseudonyms(secret: bytes):
    """A function that turns ids into keyed digests, which nobody without the secret can derive or check.

    The secret travels to the tasks inside the function. As a literal in a column expression it would stand
    in query plans and event logs.
    """

    @F.arrow_udf("string")
    def pseudonym(ids: pa.Array) -> pa.Array:
        return pa.array([hmac.digest(secret, i.encode(), "sha256").hex() for i in ids.to_pylist()], pa.string())

    return pseudonym


def anonymised_release(roster: DataFrame, secret: bytes, least: int = LEAST_GROUP) -> DataFrame:
    """One row for each released fellow: a pseudonym, state, track, cohort and outcomes.

    Fellows whose state, track and cohort at least `least` fellows share are released as they are. The others
    lose their state, and are released if at least `least` of them share track and cohort. Null is a value
    like any other. A fellow has the same pseudonym in every release made with the same secret.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    fellows = clean_roster_earliest(roster)
    groups = fellows.groupBy("state", "track", "cohort_number").agg(F.count(F.lit(1)).alias("n"))
    small = groups.where(F.col("n") < least).groupBy("track", "cohort_number").agg(F.sum("n").alias("rest"))
    g, s = groups.alias("g"), small.alias("s")
    decided = g.join(s, F.col("g.track").eqNullSafe(F.col("s.track")) & F.col("g.cohort_number").eqNullSafe(F.col("s.cohort_number")), "left")
    decided = decided.where((F.col("n") >= least) | (F.col("rest") >= least)).select("g.*")
    f, d = fellows.alias("f"), decided.alias("d")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("state", "track", "cohort_number")]
    return f.join(d, same).select(
        pseudonyms(secret)(F.col("f.fellow_id")).alias("pseudonym"),
        F.when(F.col("n") >= least, F.col("f.state")).alias("state"),
        "f.track",
        "f.cohort_number",
        "completion_status",
        "certification_status",
    )
