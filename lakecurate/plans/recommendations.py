"""Product recommendations for retail customers.

A factor model (Spark ML's alternating least squares on implicit feedback)
learns from how many invoices each customer bought a product on. Its best
products that a customer has not bought yet are recommended.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.columns import starts_with_c
from lakecurate.operators.ranking import numbered
from lakecurate.operators.relational import scalar, top_k, top_k_per_group, union_by_name
from lakecurate.plans.retail import UNKNOWN_CUSTOMER, run_clean_retail
from lakecurate.session import run_folder, work_root

RECOMMENDED, FACTORS, ITERATIONS, SEED = 10, 16, 10, 42
#: Customers are served in groups by how many products they bought: up to this many, then four times as many, and so on.
FEW_PRODUCTS = 64


def purchases(clean: DataFrame) -> DataFrame:
    """Per known customer and product bought: the number of purchase invoices."""
    bought = clean.where(
        (F.col("customer_id") != UNKNOWN_CUSTOMER)
        & F.col("product_id").isNotNull()
        & (F.col("quantity") > 0)
        & ~starts_with_c("invoice_id")
    )
    return bought.groupBy("customer_id", "product_id").agg(F.countDistinct("invoice_id").alias("invoices"))


def fit_factors(ratings: DataFrame) -> ALSModel:
    """Factors of customers and products, stored and read back so that no lost executor costs the training."""
    spark = ratings.sparkSession
    als = ALS(
        userCol="customer", itemCol="product", ratingCol="invoices", implicitPrefs=True, rank=FACTORS,
        maxIter=ITERATIONS, regParam=0.1, alpha=10.0, seed=SEED,
        numUserBlocks=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    path = f"{run_folder(spark, 'models')}/recommendations"
    als.fit(ratings).write().save(path)
    return ALSModel.load(path)


def product_recommendations(clean: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` best products for every known customer that the customer has not bought.

    Returns customer_id, rank, product_id and score. Customers who have fewer
    than ``k`` products left get those. Customers without any purchase (only
    returns) get the products that most customers buy, with a null score.
    Without purchases at all there is nothing to recommend.

    A customer with n products needs the model's best n + k at most, so asking
    for that many leaves ``k`` new ones; customers with like n are asked for
    together, which keeps the candidates in proportion to the purchases.
    """
    spark = clean.sparkSession
    bought = purchases(clean).checkpoint()
    reach = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    popular = [r["product_id"] for r in top_k(reach, k, F.col("customers").desc(), F.col("product_id")).collect()]
    if not popular:
        return spark.createDataFrame([], "customer_id string, rank int, product_id string, score double")

    customers = numbered(bought, "customer_id").withColumnRenamed("number", "customer").checkpoint()
    products = numbered(bought, "product_id").withColumnRenamed("number", "product").checkpoint()
    ratings = (
        bought.join(customers, "customer_id").join(products, "product_id").select("customer", "product", "invoices").checkpoint()
    )
    model = fit_factors(ratings)

    breadth = ratings.groupBy("customer").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    most, low, high, candidates = scalar(breadth, F.max("n")), 0, FEW_PRODUCTS, []
    while low < most:
        group = breadth.where((F.col("n") > low) & (F.col("n") <= high)).select("customer")
        candidates.append(model.recommendForUserSubset(group, k + high))
        low, high = high, 4 * high
    scored = union_by_name(candidates).select("customer", F.inline("recommendations"))
    new = scored.join(ratings, ["customer", "product"], "left_anti")
    best = top_k_per_group(new, ["customer"], k, [F.col("rating").desc(), F.col("product")])
    named = best.join(customers, "customer").join(products, "product").select(
        "customer_id", F.col("rank").cast("int"), "product_id", F.col("rating").cast("double").alias("score")
    )

    others = clean.where(F.col("customer_id") != UNKNOWN_CUSTOMER).select("customer_id").distinct()
    others = others.join(customers, "customer_id", "left_anti")
    general = others.select("customer_id", F.posexplode(F.array(*map(F.lit, popular))).alias("at", "product_id"))
    return named.unionByName(
        general.select("customer_id", (F.col("at") + 1).alias("rank"), "product_id", F.lit(None).cast("double").alias("score"))
    )


def run_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations from the invoice lines in ``folder``."""
    work_root(spark)
    return product_recommendations(run_clean_retail(spark, folder))
