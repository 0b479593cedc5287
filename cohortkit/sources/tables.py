"""Reading the programme's tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table.  Reads are lazy: a
query that touches two columns of a table scans only those two columns, and
its filters are pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import TABLE_SCHEMAS

ROSTER = "fellows_cohort"
SURVEY = "reflection_survey"
WEEKLY_LOG = "alc_weekly_log"
ENGAGEMENT = "employer_engagement"
LANDED_FILES = "landed_files"
INGEST_LEDGER = "ingest_ledger"

# The four data tables of the programme, in the order file detection tries them.
DATA_TABLES = (ROSTER, SURVEY, WEEKLY_LOG, ENGAGEMENT)
ALL_TABLES = DATA_TABLES + (LANDED_FILES, INGEST_LEDGER)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; the programme's own tables are read with their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder, by attribute."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def replaced(self, frames: Mapping[str, DataFrame]) -> Tables:
        """These tables, but with the given ones in place of the folder's."""
        other = Tables(self.spark, self.tables_dir)
        other._frames = self._frames | dict(frames)
        return other

    @property
    def roster(self) -> DataFrame:
        return self.get(ROSTER)

    @property
    def survey(self) -> DataFrame:
        return self.get(SURVEY)

    @property
    def weekly_log(self) -> DataFrame:
        return self.get(WEEKLY_LOG)

    @property
    def engagement(self) -> DataFrame:
        return self.get(ENGAGEMENT)

    @property
    def landed_files(self) -> DataFrame:
        return self.get(LANDED_FILES)

    @property
    def ledger(self) -> DataFrame:
        return self.get(INGEST_LEDGER)
