"""Product recommendations based on clusters of companies with similar purchases.

Companies are first clustered by their most purchased product, then reassigned to the cluster whose characteristic
products best match their purchases. No pairwise company or product similarities are computed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    ln,
    log2,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from dialtally.functions.numbers import hash_with_max_score
from dialtally.functions.times import timestamp_literal
from dialtally.operators.ranking import top_n_per_group
from dialtally.operators.sizes import choose_partition_count
from dialtally.workspace import cached, materialize

# Minimum lift (share within a cluster / overall share) for a product to be characteristic of that cluster.
CHARACTERISTIC_LIFT = 2.5

# Weight of the prior that smooths lift towards 1, so that small clusters don't overfit to noise.
PRIOR_WEIGHT = 200


def recommend_products(
    sales: DataFrame, cutoff_date: str, num_offers: int = 5, num_iterations: int = 1
) -> DataFrame:
    """Recommend the top `num_offers` products each company hasn't bought, using sales before `cutoff_date`.

    `score` is the fraction of the company's cluster that bought the product. If the cluster has too few candidates,
    the most popular products overall are the fallback, scored as the fraction of all companies buying them minus one.
    """
    purchase_counts = (
        sales.dropna(subset=["company", "product_sold"])
        .filter(
            (col("quantity") > 0) & (col("sold_at") < timestamp_literal(cutoff_date))
        )
        .groupBy("company", "product_sold")
        .agg(count("*").alias("times"), ceil(log2(count("*") + 1)).alias("weight"))
    )
    # After aggregation each company has one row per product, so even large accounts don't skew the partitions.
    with cached(
        purchase_counts.repartition(
            choose_partition_count(sales), "company"
        ).sortWithinPartitions("company")
    ) as purchases:
        products = materialize(
            purchases.groupBy("product_sold").agg(F.sum("weight").alias("popularity"))
        )
        assignments = _init_clusters(purchases, products)
        for _ in range(num_iterations):
            assignments = _reassign_clusters(purchases, assignments, products)
        return materialize(_select_top_offers(purchases, assignments, num_offers))


def _init_clusters(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Hash each company's most purchased product into a cluster id (`taste`) and count its products (`owns`)."""
    top_product = F.max(struct("times", "popularity", "product_sold"))["product_sold"]
    return materialize(
        purchases.join(products, "product_sold")
        .groupBy("company")
        .agg(xxhash64(top_product).alias("taste"), count("*").alias("owns"))
    )


def _reassign_clusters(
    purchases: DataFrame, assignments: DataFrame, products: DataFrame
) -> DataFrame:
    global_share = col("popularity") / products.agg(F.sum("popularity")).scalar()
    cluster_weight = F.sum("weight").over(Window.partitionBy("taste"))
    lift = (col("weight") / global_share + PRIOR_WEIGHT) / (
        col("group_weight") + PRIOR_WEIGHT
    )
    # Integer scores make the sums order-independent, which keeps cluster assignments deterministic.
    characteristic_products = materialize(
        purchases.join(assignments, "company")
        .groupBy("taste", "product_sold")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("group_weight", cluster_weight)
        .join(products, "product_sold")
        .withColumn("lift", lift)
        .filter(col("lift") >= CHARACTERISTIC_LIFT)
        .select("taste", "product_sold", ceil(1000 * ln("lift")).alias("points"))
    )
    best_clusters = (
        purchases.join(characteristic_products, "product_sold")
        .groupBy("company", "taste")
        .agg(F.sum(col("weight") * col("points")).alias("fit"))
        .groupBy("company")
        .agg(hash_with_max_score("taste", col("fit")).alias("best_taste"))
    )
    reassigned = assignments.join(best_clusters, "company", "left")
    return materialize(
        reassigned.select(
            "company", coalesce("best_taste", "taste").alias("taste"), "owns"
        )
    )


def _select_top_offers(
    purchases: DataFrame, assignments: DataFrame, num_offers: int
) -> DataFrame:
    """Select each company's top unpurchased products from its cluster's ranking and the global ranking.

    For a company that bought n products, only the first n + `num_offers` entries of each ranking are needed.
    """
    global_key = struct(lit(None).cast("long").alias("taste"))
    ranking_keys = explode(array(struct("taste"), global_key))
    memberships = assignments.select("company", "owns", ranking_keys.alias("chart"))
    company_counts = memberships.groupBy("chart").agg(count("*").alias("companies"))
    ranking_window = Window.partitionBy("chart")
    rankings = materialize(
        purchases.join(memberships, "company")
        .groupBy("chart", "product_sold")
        .agg(count("*").alias("buyers"))
        .join(company_counts, "chart")
        .select(
            "chart",
            row_number()
            .over(ranking_window.orderBy(desc("buyers"), "product_sold"))
            .alias("place"),
            "product_sold",
            (
                col("buyers") / col("companies")
                - (col("chart") == global_key).cast("int")
            ).alias("score"),
        )
    )
    candidate_ranks = explode(sequence(lit(1), (col("owns") + num_offers).cast("int")))
    candidates = (
        memberships.repartition("company")
        .withColumn("place", candidate_ranks)
        .join(rankings, ["chart", "place"])
        .join(purchases, ["company", "product_sold"], "left_anti")
        .groupBy("company", "product_sold")
        .agg(F.max("score").alias("score"))
    )
    top_offers = top_n_per_group(
        candidates, ["company"], [desc("score"), "product_sold"], num_offers
    )
    return top_offers.select(
        "company", col("position").alias("rank"), "product_sold", "score"
    )
