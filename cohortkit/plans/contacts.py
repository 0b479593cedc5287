"""Contact details shared between fellow ids, and the identity groups they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import email_key, standardise_phone
from cohortkit.operators.graph import connected_components

PHONE = "phone"
EMAIL = "email"


def _contacts(df: DataFrame, contacts: list) -> DataFrame:
    """One row per (contact_type, contact, fellow_id) from each row's contact columns.

    The contacts of a row are built once in a projection and exploded, so the
    test for a usable contact runs on the built values instead of being
    pushed down and rebuilt from the raw text.
    """
    entries = F.array(*[F.struct(F.lit(t).alias("contact_type"), c.alias("contact")) for t, c in contacts])
    return (
        df.where(F.col("fellow_id").isNotNull())
        .select("fellow_id", F.explode(entries).alias("_c"))
        .select("_c.contact_type", "_c.contact", "fellow_id")
    )


def contact_pairs(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """One row per (contact_type, contact, fellow_id) occurrence: standardised phones and e-mail keys."""
    from_roster = _contacts(roster, [(PHONE, standardise_phone("phone_number"))])
    from_survey = _contacts(
        survey, [(PHONE, standardise_phone("phone_number")), (EMAIL, email_key("email"))]
    )
    pairs = from_roster.unionByName(from_survey)
    return pairs.where(F.col("contact").isNotNull() & (F.col("contact") != ""))


def shared_contacts(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Contacts used under two or more fellow ids."""
    per_id = contact_pairs(roster, survey).groupBy("contact_type", "contact", "fellow_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_id.groupBy("contact_type", "contact")
        .agg(
            F.count(F.lit(1)).alias("fellows"),
            F.min("fellow_id").alias("min_fellow_id"),
            F.max("fellow_id").alias("max_fellow_id"),
            F.sum("_rows").cast("long").alias("rows"),
        )
        .where(F.col("fellows") >= 2)
    )


def link_fellow_identities(roster: DataFrame, survey: DataFrame) -> DataFrame:
    """Groups of fellow ids joined by shared contacts, directly or through chains.

    Only contacts shared by two or more ids can join anything, so the graph
    is built from those; a contact used by one id adds no link.
    """
    pairs = contact_pairs(roster, survey).select(
        "fellow_id", F.concat_ws(":", "contact_type", "contact").alias("key")
    ).distinct()
    shared = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") >= 2)
    edges = pairs.join(shared.select("key"), "key", "left_semi")
    groups = connected_components(edges, node="fellow_id", key="key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        groups.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select("fellow_id", F.col("component").alias("group_id"), "group_size")
    )
