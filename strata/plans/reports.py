"""Business reports over the star and the cleaned tables.

Every report is an aggregate combined map-side before its shuffle, so hot
products or customers are reduced early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import valid_on_join


def _sum_long(c: str):
    return F.sum(F.col(c).cast("long"))


def with_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Fact rows with the category of their product_key (NULL when none)."""
    cats = products_dim.select(F.col("product_key").alias("_pk"), "category")
    return fact.join(cats, fact["product_key"] == cats["_pk"], "left").drop("_pk")


def revenue_by_category_year(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    rows = with_category(fact, products_dim)
    return rows.groupBy("category", F.year("order_date").alias("order_year")).agg(
        _sum_long("sales_amount").alias("sales_amount"),
        _sum_long("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("order_lines"),
    )


def revenue_by_country_month(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    cust = customers_dim.select(F.col("customer_id").alias("_cid"), "country")
    rows = fact.join(cust, fact["customer_id"] == cust["_cid"], "left")
    return rows.groupBy("country", F.trunc("order_date", "month").alias("order_month")).agg(
        _sum_long("sales_amount").alias("sales_amount"),
        F.countDistinct("customer_id").alias("customers"),
    )


def top_products_by_revenue(fact: DataFrame, products_dim: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by sales amount in each category (ties by product number, then key)."""
    totals = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.coalesce(_sum_long("sales_amount"), F.lit(0)).alias("sales_amount"))
    dims = products_dim.select("product_key", "product_number", "category")
    ranked = totals.join(dims, "product_key", "left").withColumn("rank", F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("sales_amount").desc(), F.col("product_number").asc_nulls_first(),
                                               F.col("product_key").asc())))
    return ranked.where(F.col("rank") <= top).select(
        "category", F.col("rank").cast("int").alias("rank"), "product_key", "product_number", "sales_amount")


def customer_sales_summary(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
        _sum_long("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_country_profile(customers_dim: DataFrame) -> DataFrame:
    return customers_dim.groupBy("country", "gender").agg(F.countDistinct("customer_id").alias("customers"))


def order_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("order_lines"),
        _sum_long("sls_sales").alias("sales_amount"),
        _sum_long("sls_quantity").alias("quantity"),
        F.countDistinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"),
    )


def point_in_time_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned order line with the product version valid on its order date."""
    versions = products.select(F.col("prd_key").alias("_pk"), "prd_id", "prd_cost",
                                               F.col("prd_start_date").alias("_start"),
                                               F.col("prd_end_date").alias("_end"))
    joined = valid_on_join(sales, versions, "sls_prd_key", "_pk", "sls_order_dt", "_start", "_end")
    return joined.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "prd_id", "prd_cost",
                         "sls_sales", "sls_quantity")


def product_margin_by_year(dated_sales: DataFrame) -> DataFrame:
    """Sales, cost and margin per product and order year, over order lines with the cost valid on their date.

    Lines without amount, quantity or cost only count as ``uncosted_lines``.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull() & F.col("prd_cost").isNotNull()
    cost = F.col("prd_cost").cast("long") * F.col("sls_quantity")
    totals = dated_sales.groupBy(F.col("sls_prd_key").alias("product_number"), F.year("sls_order_dt").alias("order_year")).agg(
        F.sum(F.when(costed, F.col("sls_sales").cast("long"))).alias("sales_amount"),
        F.sum(F.when(costed, cost)).alias("cost_amount"),
        F.count(F.when(~costed, 1)).alias("uncosted_lines"))
    return totals.select("product_number", "order_year", "sales_amount", "cost_amount",
                         (F.col("sales_amount") - F.col("cost_amount")).alias("margin"), "uncosted_lines")


#: Products of one order that are paired in one go; larger orders are divided into blocks of about so many.
ORDER_BLOCK = 500


def products_bought_together(sales: DataFrame, block: int = ORDER_BLOCK) -> DataFrame:
    """Every pair of different products that share an order, the orders with both, and the pair's lift.

    Lift compares these orders with the number expected if the two were bought independently. The
    products of a very large order are dealt to blocks, and every two blocks meet in a group of their own,
    so its pairs are made by many tasks.
    """
    lines = sales.select(F.col("sls_ord_num").alias("number"), F.col("sls_prd_key").alias("product")).dropna().distinct()
    sizes = lines.groupBy("number").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int")
    dealt = lines.join(sizes, "number").withColumn("own", own).withColumn("met", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("number", "product", "own", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))
    a = dealt.withColumnsRenamed({"product": "product_a", "own": "own_a"})
    b = dealt.withColumnsRenamed({"product": "product_b", "own": "own_b"})
    # Two products of one block share several groups, and are paired in the one of that block alone.
    once = (F.least("own_a", "own_b") == F.col("low")) & (F.greatest("own_a", "own_b") == F.col("high"))
    pairs = (a.join(b, ["number", "low", "high"]).where((F.col("product_a") < F.col("product_b")) & once)
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    of_product = lines.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.count(F.lit(1)).alias("total"))
    return (pairs.join(of_product.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(of_product.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .join(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders",
                    (F.col("orders").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def _months_between(earlier: str, later: str) -> Column:
    """Calendar months from one date's month to the other's."""
    month = [12 * F.year(c) + F.month(c) for c in (earlier, later)]
    return month[1] - month[0]


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order month, and how many of them ordered in each later month."""
    rows = (fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
            .select("customer_id", "order_number", F.trunc("order_date", "MM").alias("month")).distinct())
    first = rows.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = rows.join(first, "customer_id").groupBy("cohort_month", _months_between("cohort_month", "month").alias("months_since")).agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count_distinct("order_number").alias("orders"))
    # Every customer of a cohort ordered in its first month.
    all_of_cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", all_of_cohort.alias("cohort_customers"), "active_customers", "orders")


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Per delivered file, how many cleaned order lines came in a later month than they were ordered, and what they are worth.

    ``sales`` has ``file_name`` and ``received_at`` beside the cleaned columns; months are those of UTC.
    """
    arrived = sales.withColumn("arrived", F.to_utc_timestamp("received_at", F.current_timezone()))
    months = arrived.withColumn("months", _months_between("sls_order_dt", "arrived"))
    late = F.col("months") > 0
    return months.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_if(late).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("sls_sales").cast("long"))), F.lit(0).cast("long")).alias("late_amount"),
        F.max(F.when(late, F.col("months"))).alias("max_months_late"))
