"""Predictions on customers, on made-up lines whose pattern is known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from starmart.plans.predictions import _order_habits, product_recommendations, reorder_probability

CUTOFF = dt.date(2024, 10, 1)
LINES = "customer_id bigint, product_number string, order_date date"


def test_frequent_customers_are_likelier_to_order_again(spark):
    months = [dt.date(2022 + m // 12, m % 12 + 1, 5) for m in range(33)]
    lines = [(c, "a", day) for c in range(20) for day in months]  # every month
    lines += [(c, "a", months[c - 20]) for c in range(20, 50)]  # once
    lines += [(99, "a", CUTOFF), (None, "a", months[0])]
    found = {r.customer_id: r.probability for r in reorder_probability(spark.createDataFrame(lines, LINES), CUTOFF).collect()}
    assert set(found) == set(range(50))
    assert min(found[c] for c in range(20)) > 0.8 and max(found[c] for c in range(20, 40)) < 0.2
    # Nothing that happens from the cutoff on has a bearing.
    later = spark.createDataFrame(lines + [(c, "a", CUTOFF) for c in range(20, 50)], LINES)
    assert {r.customer_id: r.probability for r in reorder_probability(later, CUTOFF).collect()} == found


def test_reorders_are_predicted_in_a_session_that_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    lines = [(c, "a", dt.date(2024, m, 5)) for c in range(9) for m in range(1, 10 if c < 5 else 2)]
    found = reorder_probability(spark.createDataFrame(lines, LINES), CUTOFF).collect()
    assert {r.customer_id for r in found} == set(range(9))


def test_reorders_without_anything_to_learn_from(spark):
    lines = spark.createDataFrame([(1, "a", dt.date(2024, 9, 30))], LINES)
    assert [tuple(r) for r in reorder_probability(lines, CUTOFF).collect()] == [(1, 0.5)]
    assert reorder_probability(lines.limit(0), CUTOFF).count() == 0


def test_recommendations_are_new_popular_and_ranked(spark):
    day = dt.date(2024, 1, 1)
    bought = {1: "abc", 2: "ab", 3: "a", 4: "abcd", 5: "abcd"}
    lines = [(c, p, day) for c, products in bought.items() for p in products * 2]
    lines += [(1, "e", CUTOFF), (6, "a", CUTOFF), (1, "unknown", day), (1, "f", None), (None, "f", day)]
    products = spark.createDataFrame([(p, "X") for p in "abcdefa"], "product_number string, category_id string")
    found = {}
    for r in product_recommendations(spark.createDataFrame(lines, LINES), products, CUTOFF, offers=2).collect():
        found.setdefault(r.customer_id, {})[r.rank] = r.product_number
    assert found == {1: {1: "d"}, 2: {1: "c", 2: "d"}, 3: {1: "b", 2: "c"}}
    assert product_recommendations(spark.createDataFrame([], LINES), products, CUTOFF).count() == 0


def test_recommendations_follow_customers_of_the_same_kind(spark):
    early, late = dt.date(2022, 1, 1), dt.date(2024, 5, 1)
    # Those who began with x went on to buy "rare", the others "common".
    lines = [(c, "x" if c < 60 else "y", early) for c in range(200)]
    lines += [(c, "rare" if c < 50 else "common", late) for c in range(200) if not 50 <= c < 60 and c != 199]
    products = [("x", "X"), ("y", "Y"), ("rare", "A"), ("common", "B")]
    products = spark.createDataFrame(products, "product_number string, category_id string")
    found = product_recommendations(spark.createDataFrame(lines, LINES), products, CUTOFF, offers=1, popularity_weight=10)
    first = {r.customer_id: r.product_number for r in found.collect()}
    assert first[55] == "rare" and first[199] == "common"


def test_order_habits_bring_customers_together_once(spark):
    days = spark.range(100).selectExpr("id % 10 AS customer_id", "date_add(DATE'2023-01-01', cast(id AS int)) AS order_date")
    habits = _order_habits(days, range(5), CUTOFF)
    assert habits.count() == 50
    # Rows for every period are made after the exchange, so tasks hold their own customers alone.
    assert habits._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_only_ranks_that_may_be_offered_are_looked_up(spark):
    day = dt.date(2024, 1, 1)
    lines = spark.createDataFrame([(c, f"p{c}", day) for c in range(30)], LINES)
    products = spark.createDataFrame([(f"p{c}", "X") for c in range(30)], "product_number string, category_id string")
    found = product_recommendations(lines, products, CUTOFF, offers=2)
    assert found.count() == 60
    # Each customer bought one product, so the third rank is the last that any may need.
    assert "(place#" in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and "<= 3)" in plan
