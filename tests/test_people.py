"""Contacts grouped into persons, against a plain merging of sets."""

from __future__ import annotations

import random
import re

from tablesync.operators.components import components
from tablesync.operators.people import person_groups

COLUMNS = "id string, email string, firstname string, lastname string, phone string"


def plain_groups(contacts: list[tuple], history: list[tuple]) -> set[tuple]:
    """Persons by comparing all records with each other."""
    group = {r[0]: {r[0]} for r in contacts}

    def text(x):
        return (x or "").strip().lower()

    def keys(r):
        first, last, digits = text(r[2]), text(r[3]), re.sub("[^0-9]", "", r[4] or "")
        return {k for k in ((text(r[1]),), (first, last, digits)) if all(k)}

    records = [(r[0], keys(r)) for r in contacts + history if r[0] in group]
    for one, own in records:
        for two, other in records:
            if own & other and group[one] is not group[two]:
                group[one] |= group[two]
                for i in group[two]:
                    group[i] = group[one]
    return {(i, min(g), len(g)) for i, g in group.items()}


def test_people_equal_a_plain_merge(spark):
    # Made-up contacts: few names and numbers, so that many of them meet.
    rng = random.Random(3)

    def record(i):
        email = rng.choice([None, "", "  ", f"u{rng.randrange(150)}@x.test", f" U{rng.randrange(150)}@X.test "])
        phone = rng.choice([None, "n/a", "(0)1 2", f"+{rng.randrange(6)}-7"])
        return (i, email, rng.choice([None, "Ann", "ann ", "Élia"]), rng.choice(["Lee", "LEE\t", "Le e", ""]), phone)

    contacts = [record(str(i)) for i in range(90)] + [(str(i), None, None, None, None) for i in range(90, 130)]
    history = [record(str(rng.randrange(160))) for _ in range(40)] + [(None, "u1@x.test", "Ann", "Lee", "1"), ("999", "u2@x.test", None, None, None)]
    for past in (history, history * 2, []):
        found = person_groups(spark.createDataFrame(contacts, COLUMNS), spark.createDataFrame(past, COLUMNS))
        assert {tuple(r) for r in found.collect()} == plain_groups(contacts, past)
    assert person_groups(spark.createDataFrame([], COLUMNS), spark.createDataFrame(history, COLUMNS)).count() == 0


def test_links_carry_over_a_long_chain_and_a_shared_email(spark):
    # Made-up contacts: each shares an email with the next, and a placeholder email joins a second group.
    chain = [(f"{i:03}", f"e{i}", None, None, None) for i in range(120)]
    past = [(f"{i:03}", f"e{i + 1}", None, None, None) for i in range(119)]
    same = [(f"s{i}", "none@x.test", None, None, None) for i in range(500)]
    found = person_groups(spark.createDataFrame(chain + same, COLUMNS), spark.createDataFrame(past, COLUMNS))
    assert {r[1:] for r in found.collect()} == {("000", 120), ("s0", 500)}


def test_components_take_the_least_node(spark):
    links = [(5, 4), (4, 9), (7, 8), (8, 8), (9, 5), (2, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {4: 4, 5: 4, 9: 4, 7: 2, 8: 2, 2: 2}
