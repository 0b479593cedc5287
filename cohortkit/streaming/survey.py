"""Survey streams: running weekly and daily counts, and duplicate-free responses.

Distinct respondents cannot be summed across batches, so each batch also
records which (key, fellow) pairs it saw first; a batch's new respondents
are its pairs absent from earlier batches.  The counts of each batch are
stored as increments, and the current result is the sum of increments per
key, which stays small however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import KIOSK_FELLOW_ID, rate_pct
from cohortkit.operators.dedup import drop_exact_duplicates
from cohortkit.plans.cleaning import SURVEY_COMPARED
from cohortkit.streaming.store import BatchLog


class DistinctCounter:
    """Per-key row measures and exact distinct ids, maintained batch by batch.

    ``measures`` maps a name to a per-row numeric Column; each is summed per
    key.  ``id_col`` is counted distinct per key (nulls ignored).  The
    (key, id) pairs already seen are partitioned by key, so a batch reads
    only the pairs of the keys it contains.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, id_col: str, measures: Mapping[str, Column]):
        self.spark = spark
        self.key = key
        self.id_col = id_col
        self.measures = dict(measures)
        self.seen = BatchLog(spark, f"{root}/seen", partition_by=(key,))
        self.increments = BatchLog(spark, f"{root}/increments")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(self.key).isNotNull())
        pairs = rows.groupBy(self.key, self.id_col).agg(
            *[F.sum(col).alias(name) for name, col in self.measures.items()]
        )
        new_pairs = pairs.where(F.col(self.id_col).isNotNull()).select(self.key, self.id_col)
        earlier = self.seen.read(before=batch_id)
        if earlier is not None:
            # Keys are weeks or days, so a batch holds few of them; only their folders are read.
            keys = pairs.select(self.key).distinct()
            earlier = earlier.join(F.broadcast(keys), self.key, "left_semi")
            new_pairs = new_pairs.join(earlier.select(self.key, self.id_col), [self.key, self.id_col], "left_anti")
        new_pairs = new_pairs.persist()
        fresh = new_pairs.groupBy(self.key).agg(F.count(F.lit(1)).alias("_new_ids"))
        increments = (
            pairs.groupBy(self.key)
            .agg(*[F.sum(name).alias(name) for name in self.measures])
            .join(fresh, self.key, "left")
            .withColumn("_new_ids", F.coalesce("_new_ids", F.lit(0)))
        )
        self.increments.write(increments, batch_id)
        self.seen.write(new_pairs, batch_id)
        new_pairs.unpersist()

    def totals(self) -> DataFrame | None:
        """Current totals per key: every measure summed, and ``distinct_ids``."""
        inc = self.increments.read()
        if inc is None:
            return None
        return inc.groupBy(self.key).agg(
            *[F.sum(name).alias(name) for name in self.measures],
            F.sum("_new_ids").alias("distinct_ids"),
        )


def weekly_counter(spark: SparkSession, root: str) -> DistinctCounter:
    return DistinctCounter(
        spark,
        root,
        key="week",
        id_col="fellow_id",
        measures={
            "rows": F.lit(1).cast("long"),
            "scored": F.col("survey_score").isNotNull().cast("long"),
            "score_sum": F.col("survey_score"),
        },
    )


def weekly_response_counts(counter: DistinctCounter) -> DataFrame | None:
    """Responses, distinct respondents, scored responses and mean score per week."""
    totals = counter.totals()
    if totals is None:
        return None
    return totals.select(
        "week",
        F.col("rows").cast("long").alias("responses"),
        F.col("distinct_ids").cast("long").alias("respondents"),
        F.col("scored").cast("long").alias("scored"),
        F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).alias("avg_score"),
    )


def daily_counter(spark: SparkSession, root: str) -> DistinctCounter:
    return DistinctCounter(
        spark,
        root,
        key="day",
        id_col="fellow_id",
        measures={
            "rows": F.lit(1).cast("long"),
            "kiosk_rows": (F.col("fellow_id") == KIOSK_FELLOW_ID).cast("long"),
        },
    )


def with_response_day(batch: DataFrame) -> DataFrame:
    """Add ``day``, the calendar day of the response timestamp (rows without one get null)."""
    return batch.withColumn("day", F.to_date("response_timestamp"))


def daily_responses(counter: DistinctCounter) -> DataFrame | None:
    """Responses, distinct respondents and the kiosk's share per calendar day."""
    totals = counter.totals()
    if totals is None:
        return None
    return totals.select(
        "day",
        F.col("rows").cast("long").alias("responses"),
        F.col("distinct_ids").cast("long").alias("respondents"),
        rate_pct(F.coalesce("kiosk_rows", F.lit(0)), "rows").alias("kiosk_share_pct"),
    )


class SurveyDeduplicator:
    """Keeps each distinct response once, in the order responses stream in.

    A copy may arrive any time after its original, so a batch is compared with all rows kept before. They are
    stored with a hash of the compared values. Only that column is read for all of them; the values are
    compared where a hash is in the batch too.
    """

    HASH = "values_hash"

    def __init__(self, spark: SparkSession, root: str):
        self.kept = BatchLog(spark, f"{root}/kept")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        firsts = drop_exact_duplicates(batch, compare=SURVEY_COMPARED).withColumn(self.HASH, F.xxhash64(*SURVEY_COMPARED))
        earlier = self.kept.read(before=batch_id)
        if earlier is not None:
            a, b = firsts.alias("a"), earlier.join(firsts.select(self.HASH), self.HASH, "left_semi").alias("b")
            same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SURVEY_COMPARED]
            firsts = a.join(b, [F.col(f"a.{self.HASH}") == F.col(f"b.{self.HASH}"), *same], "left_anti")
        self.kept.write(firsts, batch_id)

    def result(self, columns) -> DataFrame | None:
        kept = self.kept.read()
        return None if kept is None else kept.select(*columns)
