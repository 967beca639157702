"""Contacts that are one person, told by what they have or once had in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.text import norm
from tablesync.operators.components import components
from tablesync.session import written

MATCHED = ("email", "firstname", "lastname", "phone")


def match_keys(records: DataFrame) -> DataFrame:
    """What each id can be matched by: an email, or both names with a phone number's digits.

    A record without an email, or without one of the names or any digit, has no such key.
    """
    email, first, last = (norm(F.col(c)) for c in MATCHED[:3])
    digits = F.regexp_replace("phone", "[^0-9]", "")
    by_email = F.when(email.isNotNull(), F.array(email))
    by_phone = F.when(first.isNotNull() & last.isNotNull() & (digits != ""), F.array(first, last, digits))
    return records.select("id", F.explode(F.array_compact(F.array(by_email, by_phone))).alias("key")).distinct()


def person_groups(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Each contact's person, named by the least contact id, and how many contacts that person has.

    ``contacts`` has one row per id and ``history`` further records of them; records of other ids
    link nobody.  A key that many contacts share links each of them to one of them, not to each other.
    """
    ids = contacts.select("id")
    past = match_keys(history.select("id", *MATCHED)).join(ids, "id", "left_semi")
    keys = match_keys(contacts.select("id", *MATCHED)).union(past).distinct()
    keys = written(keys.select(F.struct(F.xxhash64("id").alias("hash"), "id").alias("node"), "key"), "match-keys")
    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("key", "a")
    linked = components(keys.join(shared, "key").select("a", F.col("node").alias("b")))
    people = linked.groupBy("root").agg(F.min("node.id").alias("person_id"), F.count("*").alias("contacts"))
    found = linked.join(people, "root").select("node.id", "person_id", "contacts")
    return ids.join(found, "id", "left").select(
        "id", F.coalesce("person_id", "id").alias("person_id"), F.coalesce("contacts", F.lit(1)).cast("long").alias("contacts")
    )
