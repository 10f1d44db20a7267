"""Compare the rows that tables hold with those that a refresh would load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.profile import union_all


def table_changes(held: DataFrame, new: DataFrame, key: Column, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between two versions of a table, and in which columns.

    All rows of a key are compared as a collection: repeats count, order does
    not, and NULL equals NULL. Returns ``business_key`` (text), ``change``
    (``added``, ``removed`` or ``changed``) and, for the last, ``changed_columns`` in
    the order of ``columns``. Equal rows of both versions cancel out before rows
    are taken apart into columns, and no key's rows are gathered.
    """
    names = [F.col(f"`{c}`").cast("string").alias(f"c{n}") for n, c in enumerate(columns)]
    sides = [
        df.select(key.cast("string").alias("business_key"), F.lit(side).alias("side"), *names)
        for side, df in ((-1, held), (1, new))
    ]
    cells = [f"c{n}" for n in range(len(columns))]
    rows = sides[0].unionByName(sides[1]).groupBy("business_key", *cells)
    rows = rows.agg(F.count_if(F.col("side") == -1).alias("held"), F.count_if(F.col("side") == 1).alias("new"))

    # A row for the key itself, with what each version has of it, and one per cell of a row that differs.
    surplus = F.col("new") - F.col("held")
    whole = F.array(F.struct(F.lit(-1).alias("place"), F.lit(None).cast("string").alias("value")))
    apart = F.array(*[F.struct(F.lit(n).alias("place"), F.col(c).alias("value")) for n, c in enumerate(cells)])
    taken = rows.select(
        "business_key", "held", "new", surplus.alias("surplus"),
        F.inline(F.when(surplus != 0, F.concat(whole, apart)).otherwise(whole)),
    )
    compared = taken.groupBy("business_key", "place", "value").agg(
        F.sum("held").alias("held"), F.sum("new").alias("new"), F.sum("surplus").alias("surplus"),
        F.max(F.col("surplus") != 0).alias("differs"),
    )
    of_key = F.col("place") == -1
    keys = compared.groupBy("business_key").agg(
        F.max(F.when(of_key, F.col("held"))).alias("held"),
        F.max(F.when(of_key, F.col("new"))).alias("new"),
        F.max(F.when(of_key, F.col("differs"))).alias("differs"),
        F.array_sort(F.collect_set(F.when(~of_key & (F.col("surplus") != 0), F.col("place")))).alias("places"),
    )
    change = F.when(F.col("held") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    titles = F.array(*[F.lit(c) for c in columns])
    changed = F.transform("places", lambda place: F.element_at(titles, place + 1))
    return keys.where("differs").select(
        "business_key", change.alias("change"), F.when(change == "changed", changed).alias("changed_columns")
    )


def refresh_changes(held: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Customers and products that a refresh adds, removes or changes, and in which columns.

    ``held`` and ``new`` have ``dim_customers`` and ``dim_products``. Surrogate keys are left out of
    the comparison, since every refresh numbers anew.
    """
    keys = {"dim_customers": ("customer_key", F.col("customer_id")), "dim_products": ("product_key", F.col("product_number"))}
    parts = []
    for table, (surrogate, key) in keys.items():
        columns = [c for c in new[table].columns if c != surrogate]
        changes = table_changes(held[table], new[table], key, columns)
        parts.append(changes.select(F.lit(table).alias("table_name"), "*"))
    return union_all(parts)
