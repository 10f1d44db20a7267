"""Customers who are probably registered twice, found by similar names and birth dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs of distinct ``name`` values at most one edit apart: ``name``, ``other``, ``edits``.

    An edit inserts, deletes or replaces one code point. Pairs come in both
    orders, and every name is paired with itself. Two names of one length are
    an edit apart if dropping the same place leaves the same rest; otherwise
    the shorter is what is left of the longer. Joining on these rests finds
    exactly the wanted pairs, so none has to be compared and thrown away.
    """
    places = F.sequence(F.lit(1), F.length("name"))
    rest = F.transform(places, lambda at: F.concat(F.expr("name").substr(F.lit(1), at - 1), F.expr("name").substr(at + 1, F.length("name"))))
    dropped = names.where(F.col("name") != "").select("name", F.posexplode(rest).alias("place", "rest"))
    dropped = materialize(dropped, "shortened-names")

    replaced = dropped.alias("a").join(dropped.alias("b"), ["place", "rest"]).where("a.name != b.name")
    replaced = replaced.select(F.col("a.name").alias("name"), F.col("b.name").alias("other"))
    # Dropping either of two equal neighbours leaves the same rest.
    longer = dropped.select("name", "rest").distinct()
    longer = longer.join(names.select(F.col("name").alias("other")), F.col("rest") == F.col("other")).select("name", "other")
    shorter = longer.select(F.col("other").alias("name"), F.col("name").alias("other"))
    edited = replaced.unionByName(longer).unionByName(shorter).withColumn("edits", F.lit(1))
    return edited.unionByName(names.select("name", F.col("name").alias("other"), F.lit(0).alias("edits")))


def customers_registered_twice(dim_customers: DataFrame) -> DataFrame:
    """Pairs of customers with equal or nearly equal names whose birth dates do not contradict.

    Names are compared in lower case and may differ by one edit; customers
    without a first or last name are left out. A customer with several
    dimension rows has the birth dates of all of them. Two customers fit if they share one, or if either
    has none. Only fitting pairs are ever joined: dated customers
    meet on name and birth date, undated ones meet all of a similar name.
    """
    named = dim_customers.where("customer_id is not null and first_name != '' and last_name != ''")
    customers = named.groupBy("customer_id", F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name")).agg(
        F.collect_set("birthdate").alias("birthdates")
    )
    customers = materialize(customers, "named-customers")
    names = materialize(similar_names(customers.select("name").distinct()), "similar-names")

    dated = customers.select("customer_id", "name", F.explode("birthdates").alias("birthdate"))
    others = dated.select(F.col("customer_id").alias("other_id"), F.col("name").alias("other"), "birthdate")
    # Two customers may share more than one birth date.
    same = dated.join(names, "name").join(others, ["other", "birthdate"]).where("customer_id < other_id")
    same = same.select("customer_id", "other_id", "edits", F.lit(True).alias("same_birthdate")).distinct()

    undated = F.size("birthdates") == 0
    everyone = customers.select(F.col("customer_id").alias("other_id"), F.col("name").alias("other"), undated.alias("both"))
    open_pairs = customers.where(undated).join(names, "name").join(everyone, "other")
    # Two undated customers find each other from both sides.
    open_pairs = open_pairs.where("customer_id < other_id or (customer_id > other_id and not both)")
    open_pairs = open_pairs.select("customer_id", "other_id", "edits", F.lit(False).alias("same_birthdate"))
    return same.unionByName(open_pairs).select(
        F.least("customer_id", "other_id").alias("customer_a"),
        F.greatest("customer_id", "other_id").alias("customer_b"),
        "edits",
        "same_birthdate",
    )
