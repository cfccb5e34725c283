"""Multinomial naive Bayes classifier that predicts a seller's department from the products they sell.

The model is count-based, so a seller's own contribution can be subtracted to get a leave-one-out prediction.
Because it is trained only on other sellers, a mismatch with the recorded department is worth investigating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    ln,
    log1p,
    log2,
    rint,
    struct,
    when,
    xxhash64,
)

from dialtally.functions.numbers import hash_with_max_score, sum_or_zero
from dialtally.operators.skew import partition_count_for_rows
from dialtally.workspace import materialize

# Additive smoothing: the pseudo-count given to every product in every department.
SMOOTHING = 0.5


def predict_departments(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each caller's `known_area` (null if missing or conflicting) and the `predicted_area` from their sales.

    The prediction is the most likely department among those where another seller sold one of the caller's
    products. If there is none, it falls back to the department with the most other sellers.
    """
    labels = (
        activity.dropna(subset=["id", "area"])
        .groupBy(col("id").alias("caller_id"))
        .agg(when(F.min("area") == F.max("area"), F.min("area")).alias("known_area"))
    )
    # Log-scale the sale counts so that a high-volume seller, such as an order desk, can't dominate a department.
    features = materialize(
        sales.dropna(subset=["caller_id", "product_sold"])
        .groupBy("caller_id", "product_sold")
        .agg(count("*").alias("sales"), ceil(log2(count("*") + 1)).alias("weight"))
        .join(labels, "caller_id", "left")
    )
    callers = materialize(
        features.groupBy("caller_id", "known_area").agg(
            F.sum("sales").alias("sale_count"), F.sum("weight").alias("caller_weight")
        )
    )
    areas = materialize(
        callers.filter(col("known_area").isNotNull())
        .groupBy(col("known_area").alias("area"))
        .agg(count("*").alias("sellers"), F.sum("caller_weight").alias("area_weight"))
    )
    predicted = coalesce("likeliest_area", _largest_other_area(areas))
    return callers.join(
        _predict_areas(features, callers, areas).hint("shuffle_hash"),
        "caller_id",
        "left",
    ).select("caller_id", "sale_count", "known_area", predicted.alias("predicted_area"))


def _predict_areas(
    features: DataFrame, callers: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the highest-scoring department for each caller.

    Each feature row fans out to many departments, so departments are keyed by `label`, a hash of their name.
    """
    label = xxhash64("area").alias("label")
    model = materialize(
        features.groupBy(col("known_area").alias("area"), "product_sold")
        .agg(F.sum("weight").alias("model_weight"), count("*").alias("habits"))
        .select("*", label, _product_score(col("model_weight")).alias("worth"))
    )
    product_count, feature_rows, join_rows = (
        model.groupBy("product_sold")
        .agg(F.sum("habits").alias("habits"), count("area").alias("areas"))
        .agg(
            count("*"), sum_or_zero("habits"), sum_or_zero(col("habits") * col("areas"))
        )
        .first()
    )
    # Each task holds one sum per (caller, department). AQE sees only the feature rows before the fan-out and would
    # coalesce the partitions, so set their number explicitly.
    num_partitions = partition_count_for_rows(
        features.sparkSession,
        feature_rows + min(join_rows, callers.count() * areas.count()),
    )
    is_own_area = col("area") == col("known_area")

    def leave_one_out(total_col: str, contribution: Column) -> Column:
        return col(total_col) - when(is_own_area, contribution).otherwise(0)

    # Products that a department never sold contribute zero to this sum, so they need no rows.
    peer_weight = leave_one_out("model_weight", col("weight"))
    evidence = (
        features.repartition(num_partitions, "caller_id")
        .sortWithinPartitions("caller_id")
        .join(model.filter(col("area").isNotNull()), "product_sold")
        .filter(peer_weight > 0)
        .groupBy("caller_id", "label")
        .agg(
            F.sum(
                col("weight")
                * when(is_own_area, _product_score(peer_weight)).otherwise(col("worth"))
            ).alias("evidence")
        )
    )
    log_prior = ln(leave_one_out("sellers", lit(1)))
    log_normalizer = ln(
        leave_one_out("area_weight", col("caller_weight")) + SMOOTHING * product_count
    )
    # Round so that equal scores tie regardless of floating-point summation order.
    score = rint(
        1e6 * (log_prior + col("evidence") - col("caller_weight") * log_normalizer)
    )
    # Use a shuffle hash join to avoid sorting the aggregated rows or broadcasting all callers.
    return (
        evidence.join(callers.hint("shuffle_hash"), "caller_id")
        .join(areas.select("*", label), "label")
        .groupBy("caller_id")
        .agg(hash_with_max_score("label", score).alias("label"))
        .join(areas.select(label, col("area").alias("likeliest_area")), "label")
    )


def _product_score(weight: Column) -> Column:
    """Return the log ratio of a product's smoothed weight in a department to that of a product it never sold."""
    return log1p(weight / SMOOTHING)


def _largest_other_area(areas: DataFrame) -> Column:
    """Return the department with the most sellers, excluding the current seller. Only the top two can qualify."""
    sizes = [
        (
            lit(seller_count) - col("known_area").eqNullSafe(area).cast("long"),
            lit(area).alias("area"),
        )
        for area, seller_count in areas.orderBy(desc("sellers"), "area")
        .select("area", "sellers")
        .take(2)
    ]
    if not sizes:
        return lit(None).cast("string")
    candidates = [
        when(peer_count > 0, struct((-peer_count).alias("order"), area))
        for peer_count, area in sizes
    ]
    return array_min(array(*candidates))["area"]
