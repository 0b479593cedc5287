"""The scheduled weekly run: ingest new files, merge them into the four tables, refresh the analyses.

Each run writes its outputs into a new folder ``out_root/runs/<run>``, so
earlier weeks stay readable and nothing is deleted.  The ingest state under
``out_root/ingest`` is shared by all runs and incremental: a weekly run
picks up only files that landed since the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans import centres, cleaning, landing, programme
from cohortkit.plans.runs import new_attempt
from cohortkit.sources.schemas import TABLE_SCHEMAS
from cohortkit.sources.tables import ENGAGEMENT, LANDED_FILES, ROSTER, SURVEY, WEEKLY_LOG, Tables, table_path
from cohortkit.streaming.jobs import ingest_landed_files


def _store(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def weekly_refresh(spark: SparkSession, tables: Tables, landing_dir: str, out_root: str) -> DataFrame:
    """Run the weekly refresh and return one row per output: its step, name, path and row count."""
    state_root = out_root.rstrip("/")
    out_root = f"{state_root}/runs/{new_attempt()}"
    outputs: list[tuple[str, str, str]] = []

    files = ingest_landed_files(spark, landing_dir, f"{state_root}/ingest", tables.ledger)
    _store(files, f"{out_root}/ingest_status")
    outputs.append(("ingest", "landed_files", f"{out_root}/ingest_status"))

    # The merged tables have the landed rows too, and the analyses below read them.
    landed = tables.replaced({LANDED_FILES: spark.read.schema(TABLE_SCHEMAS[LANDED_FILES]).parquet(landing_dir)})
    merged = landing.publish(spark, landed, landing.ALL_KINDS, f"{out_root}/tables")
    for name in landing.ALL_KINDS:
        outputs.append(("clean", name, table_path(f"{out_root}/tables", name)))
    _store(cleaning.roster_quarantine(tables.roster), f"{out_root}/quarantine/{ROSTER}")
    outputs.append(("quarantine", ROSTER, f"{out_root}/quarantine/{ROSTER}"))
    run_logs = {
        ROSTER: cleaning.roster_run_log(tables.roster),
        SURVEY: cleaning.survey_run_log(tables.survey),
        WEEKLY_LOG: cleaning.weekly_log_run_log(tables.weekly_log),
        ENGAGEMENT: cleaning.engagement_run_log(tables.engagement),
    }
    for name, log in run_logs.items():
        log.write.json(f"{out_root}/logs/{name}")

    roster, survey, log = merged.roster, merged.survey, merged.weekly_log
    analyses = {
        "lowest_completion": programme.lowest_completion(roster, log),
        "absent_members": programme.absent_members(roster, survey),
        "attendance_trend": centres.attendance_trend(log),
        "certification_ranking": programme.certification_ranking(roster),
        "at_risk_members": programme.at_risk_members(roster, survey),
    }
    for name, result in analyses.items():
        _store(result, f"{out_root}/analyses/{name}")
        outputs.append(("analysis", name, f"{out_root}/analyses/{name}"))

    summary = None
    for step, name, path in outputs:
        # Every stored output is counted back from storage, so the summary reports what was written.
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"
        )
        summary = one if summary is None else summary.unionByName(one)
    return summary
