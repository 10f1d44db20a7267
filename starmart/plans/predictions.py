"""What customers will do next: whether they order again, and products to offer them.

Both jobs learn from lines ordered before a cutoff date alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import bounded_broadcast, bring_together, materialize, scratch_path

# Months that a reorder is predicted for.
REORDER_MONTHS = 3
# Earlier periods of that length from which reordering is learned: a year, so every season has one.
LEARNED_PERIODS = 4


def _order_habits(days: DataFrame, periods: range, cutoff: dt.date) -> DataFrame:
    """Per customer and period, ordering habits before its start and whether they ordered in it.

    Period 0 starts at the cutoff, period 1 ``REORDER_MONTHS`` earlier, and so on. Days are
    brought together by customer once, before there is a row for every period, so no
    task holds more customers than its share.
    """
    days = bring_together(days, "customer_id").distinct()
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.add_months(F.lit(cutoff), -REORDER_MONTHS * p).alias("start")) for p in periods])
    dated = days.select("customer_id", "order_date", F.inline(starts))
    before = F.col("order_date") < F.col("start")
    last_year = before & (F.col("order_date") >= F.add_months("start", -12))
    within = ~before & (F.col("order_date") < F.add_months("start", REORDER_MONTHS))
    day = F.when(before, F.col("order_date"))
    habits = dated.groupBy("customer_id", "period", "start").agg(
        F.log1p(F.count_if(before)).alias("orders"),
        F.log1p(F.count_if(last_year)).alias("recent_orders"),
        F.log1p(F.date_diff("start", F.max(day))).alias("since_last"),
        F.log1p(F.date_diff("start", F.min(day))).alias("since_first"),
        F.max(within.cast("double")).alias("ordered"),
    )
    return habits.where("since_last is not null")


def reorder_probability(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Probability that each customer orders within three months of ``cutoff``.

    ``lines`` has ``customer_id`` and ``order_date``. A logistic regression
    learns from the year before the cutoff how the number of days with orders,
    in all and lately, and the time since the first and the last of them bear
    on ordering in the next three months. Without customers of both kinds to learn from,
    all get the smoothed share of those who ordered.
    """
    days = lines.where(F.col("order_date") < F.lit(cutoff)).where("customer_id is not null").select("customer_id", "order_date")
    inputs = ["orders", "recent_orders", "since_last", "since_first"]
    vectors = VectorAssembler(inputCols=inputs, outputCol="habits")
    habits = materialize(_order_habits(days, range(LEARNED_PERIODS + 1), cutoff), "order-habits")
    known, now = habits.where("period > 0"), habits.where("period = 0")

    rows, ordered = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("ordered"), F.lit(0.0))).first()
    if not 0 < ordered < rows:
        return now.select("customer_id", F.lit((ordered + 1) / (rows + 2)).alias("probability"))
    learner = LogisticRegression(featuresCol="habits", labelCol="ordered", probabilityCol="chances", regParam=1e-4)
    # A fitted model refers to its session, which cannot be sent to tasks once it has observed a table; a stored one does not.
    stored = scratch_path(lines.sparkSession, "reorder-model")
    learner.fit(vectors.transform(known)).save(stored)
    predicted = LogisticRegressionModel.load(stored).transform(vectors.transform(now.drop("ordered")))
    return predicted.select("customer_id", vector_to_array("chances")[1].alias("probability"))


# Months before the cutoff whose first purchases show what each kind of customer buys next.
FOLLOWED_MONTHS = 12
# First purchases of one kind of customer that weigh as much as the popularity of products among all.
POPULARITY_WEIGHT = 10_000


def _favourite_category(bought: DataFrame) -> DataFrame:
    """The category of which each customer bought most products, the last by name if several, and how many they bought in all."""
    per_category = bring_together(bought.select("customer_id", "category"), "customer_id").groupBy("customer_id", "category")
    return per_category.agg(F.count(F.lit(1)).alias("products")).groupBy("customer_id").agg(
        F.max_by("category", F.struct("products", "category")).alias("favourite"), F.sum("products").alias("products")
    )


def product_recommendations(
    lines: DataFrame, products: DataFrame, cutoff: dt.date, offers: int = 10, popularity_weight: int = POPULARITY_WEIGHT
) -> DataFrame:
    """Recommend to each customer ``offers`` products they have not bought before ``cutoff``.

    ``lines`` has ``customer_id``, ``product_number`` and ``order_date``;
    ``products`` has ``product_number`` and ``category_id``, and lines of other products are left out. Customers are
    told apart by their favourite category. For each category, products are
    ranked by popularity and by what its customers went on to buy in the last
    year, which counts for more the more of them there are. A customer who
    bought n products finds the best new ones among the first n + ``offers``
    ranks, so no customer is matched with all products, and no rank is looked
    up beyond those that the customer with most products may need.
    """
    categories = products.groupBy("product_number").agg(F.coalesce(F.min("category_id"), F.lit("")).alias("category"))
    before = lines.where(F.col("order_date") < F.lit(cutoff)).where("customer_id is not null")
    before = bring_together(before, "customer_id")
    bought = before.groupBy("customer_id", "product_number").agg(F.min("order_date").alias("since"))
    bought = materialize(bought.join(bounded_broadcast(categories), "product_number"), "products-bought")

    followed = F.col("since") >= F.add_months(F.lit(cutoff), -FOLLOWED_MONTHS)
    favourites = materialize(_favourite_category(bought), "favourite-categories")
    next_bought = (
        bought.where(followed)
        .join(_favourite_category(bought.where(~followed)), "customer_id")
        .groupBy("favourite", "product_number")
        .agg(F.count(F.lit(1)).alias("bought_next"))
    )
    # Every product stands once in the ranking of every category.
    kinds = F.array(*[F.lit(row.favourite) for row in favourites.select("favourite").distinct().collect()])
    popular = bought.groupBy("product_number").agg(F.count(F.lit(1)).alias("buyers"))
    purchases = bought.count()
    share = F.col("buyers") / F.lit(float(max(purchases, 1)))
    ranked = popular.select("product_number", share.alias("share"), F.explode(kinds).alias("favourite"))
    score = F.coalesce("bought_next", F.lit(0)) + popularity_weight * F.col("share")
    place = F.row_number().over(Window.partitionBy("favourite").orderBy(F.desc("score"), "product_number"))
    ranked = ranked.join(next_bought, ["favourite", "product_number"], "left").withColumn("score", score)
    ranked = materialize(ranked.select("favourite", "product_number", place.alias("place")), "ranked-products")

    most = favourites.agg(F.coalesce(F.max("products"), F.lit(0))).first()[0]
    leading = bounded_broadcast(ranked.where(F.col("place") <= most + offers))
    owned = (
        bring_together(bought.select("customer_id", "product_number"), "customer_id")
        .join(favourites.hint("shuffle_hash"), "customer_id")
        .join(leading, ["favourite", "product_number"], "left")
        .groupBy("customer_id", "favourite", "products")
        .agg(F.collect_list("place").alias("owned"))
    )
    first = F.sequence(F.lit(1), F.col("products").cast("int") + offers)
    best = F.slice(F.array_except(first, "owned"), 1, offers)
    offered = owned.select("customer_id", "favourite", F.posexplode(best).alias("before", "place"))
    return offered.join(leading, ["favourite", "place"]).select(
        "customer_id", (F.col("before") + 1).cast("int").alias("rank"), "product_number"
    )
