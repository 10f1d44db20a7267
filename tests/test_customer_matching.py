"""Customers registered twice, against comparing every pair."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from starmart.plans.customer_matching import customers_registered_twice

SCHEMA = "customer_id bigint, first_name string, last_name string, birthdate date"
DAY, OTHER_DAY = dt.date(1980, 5, 6), dt.date(1990, 1, 2)


def edits(a: str, b: str) -> int:
    """Edit distance of two texts, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_pairs_equal_those_of_comparing_everyone(spark):
    # Names made up for the test: repeated letters, accents, a letter beyond 16 bits, inner spaces.
    names = [("Anna", "Lee"), ("Ana", "Lee"), ("ANNA", "lee"), ("Anna", "Leé"), ("Annna", "Lee"), ("Ann a", "Lee"), ("𝒜nna", "Lee"), ("A", "B")]
    rows = [
        (10 * n + d, *name, date) for n, name in enumerate(names) for d, date in enumerate((DAY, OTHER_DAY, None))
    ]
    rows += [(5, "Anna", "Lee", DAY), (5, "Anna", "Lee", OTHER_DAY), (5, "Anna", "Lee", OTHER_DAY), (6, "Anna", "Lee", None), (6, "Anna", "Lee", DAY)]
    rows += [(7, None, "Lee", None), (8, "", "Lee", None), (9, "Anna", None, None), (None, "Anna", "Lee", DAY)]
    found = customers_registered_twice(spark.createDataFrame(rows, SCHEMA))

    known = {}
    for customer, first, last, date in rows:
        if customer is not None and first and last:
            known.setdefault(customer, (f"{first} {last}".lower(), set()))[1].update({date} - {None})
    wanted = []
    for a, b in combinations(sorted(known), 2):
        (name_a, dates_a), (name_b, dates_b) = known[a], known[b]
        if edits(name_a, name_b) <= 1 and (dates_a & dates_b or not dates_a or not dates_b):
            wanted.append((a, b, edits(name_a, name_b), bool(dates_a & dates_b)))
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 50


def test_no_customers(spark):
    assert customers_registered_twice(spark.createDataFrame([], SCHEMA)).count() == 0
