"""Survey responses attached to rostered fellows by keys that grow weaker: the id, the tidied id, the phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import standardise_phone, strip_unicode, valid_fellow_id


def _spread(key: Column) -> Column:
    """The key, or where it is null a text that equals no key, so that rows without one don't meet in one task."""
    return F.coalesce(key, F.concat(F.lit("none "), F.col("ingest_seq")))


def match_survey_to_roster(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """For every response, the rostered fellow it belongs to and the `method` that found them.

    `exact`: the id is on the roster. `normalised`: it is once outer white space is removed and letters are
    upper-cased. `phone`: the phone number belongs to exactly one rostered fellow; a shared number never
    matches. `none`: no fellow was found. Case and padding of the id don't change who is found.
    """
    rostered = roster.where(valid_fellow_id("fellow_id"))
    ids = rostered.select(F.col("fellow_id").alias("_id")).distinct()
    tidy = F.upper(strip_unicode("fellow_id"))
    by_id = survey.select("ingest_seq", "fellow_id", "phone_number").join(ids, _spread(tidy) == F.col("_id"), "left")

    phones = rostered.select("fellow_id", standardise_phone("phone_number").alias("_phone")).where(F.col("_phone") != "")
    owners = phones.groupBy("_phone").agg(F.min("fellow_id").alias("_owner"), F.max("fellow_id").alias("_other"))
    owners = owners.where(F.col("_owner") == F.col("_other")).drop("_other")
    phone = F.when(F.col("_id").isNull(), F.nullif(standardise_phone("phone_number"), F.lit("")))
    found = by_id.join(owners, _spread(phone) == F.col("_phone"), "left")
    method = (
        F.when(F.col("fellow_id") == F.col("_id"), "exact")
        .when(F.col("_id").isNotNull(), "normalised")
        .when(F.col("_owner").isNotNull(), "phone")
        .otherwise("none")
    )
    return found.select("ingest_seq", "fellow_id", F.coalesce("_id", "_owner").alias("matched_fellow_id"), method.alias("method"))
