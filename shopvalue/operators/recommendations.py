"""Products that a buyer lacks, in the order in which it is likely to want them."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.baskets import frequent_pairs, least_count
from shopvalue.operators.lines import known_customers
from shopvalue.operators.ranking import global_rank, sent_if_few
from shopvalue.session import materialize

# Ship this module's code with the pandas function, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def owned_products(customers: DataFrame, invoices: DataFrame, sold: DataFrame) -> DataFrame:
    """What each known customer purchased, and whether on its last invoice or before.

    ``sold`` has invoice_no and product. Invoices learn whether they are their buyer's last one
    before they meet the lines, so lines carry no dates. Columns: customer_id, product, before,
    on_last.
    """
    heads = invoices.where("customer_id IS NOT NULL").select("invoice_no", "customer_id", "invoice_date")
    heads = known_customers(heads.join(sold.select("invoice_no").distinct(), "invoice_no", "left_semi"), customers)
    invoice = F.struct("invoice_date", "invoice_no")
    last = heads.groupBy("customer_id").agg(F.max(invoice).alias("last"))
    heads = heads.join(last, "customer_id").select("invoice_no", "customer_id", (invoice == F.col("last")).alias("is_last"))
    return sold.join(heads, "invoice_no").groupBy("customer_id", "product").agg(
        F.max(~F.col("is_last")).alias("before"), F.max("is_last").alias("on_last")
    )


def _wanted(links: dict[int, tuple[np.ndarray, np.ndarray]], listed: int, count: int) -> Column:
    """Pandas function from the places of a buyer's own products to those of the ``count`` it wants most.

    ``links`` has the places and shares of the products that go with the one at a place.
    """
    linked = max((int(places.max()) for places, _ in links.values()), default=0)

    def first(own: np.ndarray) -> np.ndarray:
        # The best sellers that a buyer lacks stand at most as many places behind the
        # ``count``-th as it has products.
        size = 1 + max(linked, min(len(own) + count, listed))
        score = np.zeros(size)
        found = [links[place] for place in own.tolist() if place in links]
        if found:
            places, shares = (np.concatenate(parts) for parts in zip(*found, strict=True))
            # Sums of shares may differ in their last digits from run to run.
            score = np.bincount(places, shares, size).round(9)
        score[0] = score[own[own < size]] = -1
        order = np.argsort(-score, kind="stable")[:count]
        return order[score[order] >= 0]

    def wanted(own: pd.Series) -> pd.Series:
        return own.map(first)

    return F.pandas_udf(wanted, "array<int>")


def recommended(owned: DataFrame, count: int = 10, min_share: float = 0.05) -> DataFrame:
    """(customer_id, rank, product_name): ``count`` products for each buyer that it lacks.

    ``owned`` has distinct rows of customer_id and product_name, and is read twice. A
    product scores the sum, over the buyer's own products, of the share of their buyers that
    also have it; pairs count from ``min_share`` of all buyers. Ties, and places left over, go to
    the products with most buyers, so there are fewer rows only where a buyer lacks fewer.

    Products are known by their place in the best-seller list, and a buyer is one row with the
    places of its products. Every task holds the pairs: however large the shop, there are at most
    the mean squared number of products of a buyer, divided by ``min_share``.
    """
    sellers = owned.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers"))
    listed = global_rank(sellers, [F.desc("buyers"), F.asc("product_name")], "place")
    listed = sent_if_few(listed.select("product_name", F.col("place").cast("int"), "buyers"))
    places = owned.join(listed, "product_name").select("customer_id", "place").repartition("customer_id")
    buyers = materialize(places.groupBy("customer_id").agg(F.sort_array(F.collect_list("place")).alias("own")))

    least = max(1, least_count(min_share, buyers.count()))
    frequent = {r.place: r.buyers for r in listed.where(F.col("buyers") >= least).collect()}
    sets = buyers.select(F.filter("own", lambda place: place <= len(frequent)).alias("items"))
    links = {}
    for one, two, holders in frequent_pairs(sets, least).collect():
        links.setdefault(one, []).append((two, holders / frequent[one]))
        links.setdefault(two, []).append((one, holders / frequent[two]))
    links = {place: (np.array([p for p, _ in found]), np.array([s for _, s in found])) for place, found in links.items()}

    wanted = buyers.select("customer_id", F.posexplode(_wanted(links, listed.count(), count)("own")).alias("at", "place"))
    return wanted.join(listed, "place").select("customer_id", (F.col("at") + 1).alias("rank"), "product_name")
