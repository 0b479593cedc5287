"""Dropout risk: a model of who will not complete, learned from fellows with a known outcome.

Features come from enrolment (cohort, track, enrolment date, centre),
survey engagement (responses, weeks answered, last week, mean score, late
weeks) and the centre's attendance; completion and certification status are
only used as the label.  A holdout of ids (number divisible by 5) is never
trained on, so its scores measure the model honestly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.centres import valid_log
from cohortkit.plans.programme import first_response_per_week
from cohortkit.plans.roster import ENROLLED_ON, kept_roster

NUMERIC_FEATURES = (
    "cohort_number_f",
    "days_enrolled_before_start",
    "has_enrolment_date",
    "responses",
    "weeks_answered",
    "last_week_f",
    "first_week_f",
    "avg_score_f",
    "answered_late_weeks",
    "weeks_since_last",
    "centre_present_per_fellow",
    "centre_weeks_reported",
    "has_centre",
)
PROGRAMME_START = "2024-02-05"


def labelled_fellows(roster: DataFrame) -> DataFrame:
    """The kept roster with the label (1 incomplete, 0 complete, else null) and the holdout flag."""
    kept = kept_roster(roster, keep=["alc_code", "cohort_number", "track", ENROLLED_ON, "completion_status"])
    number = F.regexp_extract("fellow_id", r"^FLW-([0-9]{8})\z", 1)
    return kept.select(
        "fellow_id",
        "alc_code",
        "cohort_number",
        "track",
        ENROLLED_ON,
        F.when(F.col("completion_status") == "incomplete", 1)
        .when(F.col("completion_status") == "complete", 0)
        .cast("int")
        .alias("label"),
        F.coalesce(
            (number != "") & (F.pmod(F.when(number != "", number).cast("bigint"), F.lit(5)) == 0), F.lit(False)
        ).alias("in_holdout"),
    )


def fellow_features(roster: DataFrame, survey: DataFrame, log: DataFrame) -> DataFrame:
    """One feature row per kept fellow; no outcome column is used."""
    fellows = labelled_fellows(roster)
    firsts = first_response_per_week(survey).where(F.col("week").isNotNull())
    engagement = firsts.groupBy("fellow_id").agg(
        F.count(F.lit(1)).alias("weeks_answered"),
        F.sum("responses").alias("responses"),
        F.max("week").alias("last_week"),
        F.min("week").alias("first_week"),
        F.avg("survey_score").alias("avg_score"),
        F.count_if(F.col("week") >= 9).alias("answered_late_weeks"),
    )
    m = survey.agg(F.max("week")).scalar()
    members = fellows.where(F.col("alc_code").isNotNull()).groupBy("alc_code").agg(
        F.count(F.lit(1)).alias("_members")
    )
    centre = (
        valid_log(log)
        .groupBy("alc_code")
        .agg(
            F.sum("fellows_present").alias("_present"),
            F.count_distinct("week_number").alias("centre_weeks_reported"),
        )
        .join(members, "alc_code", "left")
        .select(
            "alc_code",
            "centre_weeks_reported",
            (F.col("_present") / F.greatest(F.coalesce("_members", F.lit(1)), F.lit(1))).alias(
                "centre_present_per_fellow"
            ),
        )
    )
    start = F.to_date(F.lit(PROGRAMME_START))
    df = fellows.join(engagement, "fellow_id", "left").join(centre, "alc_code", "left")
    return df.select(
        "fellow_id",
        "label",
        "in_holdout",
        F.coalesce("track", F.lit("(none)")).alias("track_key"),
        F.coalesce(F.col("cohort_number").cast("double"), F.lit(0.0)).alias("cohort_number_f"),
        F.coalesce(F.datediff(start, F.col(ENROLLED_ON)).cast("double"), F.lit(0.0)).alias(
            "days_enrolled_before_start"
        ),
        F.col(ENROLLED_ON).isNotNull().cast("double").alias("has_enrolment_date"),
        F.coalesce(F.col("responses").cast("double"), F.lit(0.0)).alias("responses"),
        F.coalesce(F.col("weeks_answered").cast("double"), F.lit(0.0)).alias("weeks_answered"),
        F.coalesce(F.col("last_week").cast("double"), F.lit(0.0)).alias("last_week_f"),
        F.coalesce(F.col("first_week").cast("double"), F.lit(0.0)).alias("first_week_f"),
        F.coalesce(F.col("avg_score"), F.lit(0.0)).alias("avg_score_f"),
        F.coalesce(F.col("answered_late_weeks").cast("double"), F.lit(0.0)).alias("answered_late_weeks"),
        F.coalesce((m - F.col("last_week")).cast("double"), m.cast("double"), F.lit(0.0)).alias(
            "weeks_since_last"
        ),
        F.coalesce(F.col("centre_present_per_fellow"), F.lit(0.0)).alias("centre_present_per_fellow"),
        F.coalesce(F.col("centre_weeks_reported").cast("double"), F.lit(0.0)).alias("centre_weeks_reported"),
        F.col("alc_code").isNotNull().cast("double").alias("has_centre"),
    )


def risk_pipeline() -> Pipeline:
    """Track one-hot encoding, scaled numeric features and a regularised logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="track_key", outputCol="track_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["track_idx"], outputCols=["track_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="numeric"),
            StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["numeric_scaled", "track_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=50, regParam=0.01),
        ]
    )


def train_dropout_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled fellows outside the holdout only."""
    train = features.where(F.col("label").isNotNull() & ~F.col("in_holdout")).withColumn(
        "label_d", F.col("label").cast("double")
    )
    return risk_pipeline().fit(train)


def score_fellows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``risk_score`` in [0, 1] for every fellow: the model's probability of not completing."""
    scored = model.transform(features.withColumn("label_d", F.col("label").cast("double")))
    return scored.select(
        "fellow_id",
        "label",
        "in_holdout",
        vector_to_array("probability")[1].alias("risk_score"),
    )


def dropout_risk_scores(roster: DataFrame, survey: DataFrame, log: DataFrame) -> DataFrame:
    """Train on the known outcomes outside the holdout and score every kept fellow."""
    features = fellow_features(roster, survey, log).persist()
    model = train_dropout_model(features)
    features.unpersist()
    return score_fellows(model, features)


def store_and_evaluate(roster: DataFrame, survey: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Train, store the model at ``path`` and its scores beside it, and describe it in one row.

    The row gives the model's location, how many fellows it trained on and
    was held out from, and the area under the ROC curve on the holdout.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    features = fellow_features(roster, survey, log).persist()
    model = train_dropout_model(features)
    model.write().save(path)
    scored = score_fellows(model, features)
    scored.write.parquet(f"{path.rstrip('/')}-scores")
    holdout = scored.where(F.col("in_holdout") & F.col("label").isNotNull()).withColumn(
        "label", F.col("label").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(holdout)
    counts = features.agg(
        F.count_if(F.col("label").isNotNull() & ~F.col("in_holdout")).alias("train_fellows"),
        F.count_if(F.col("label").isNotNull() & F.col("in_holdout")).alias("holdout_fellows"),
        F.count(F.lit(1)).alias("fellows"),
    )
    features.unpersist()
    return counts.select(
        F.lit(path).alias("model_path"),
        "fellows",
        "train_fellows",
        "holdout_fellows",
        F.lit(float(auc)).alias("holdout_auc"),
    )
