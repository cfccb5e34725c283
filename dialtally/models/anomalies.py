"""Anomaly scoring for sales, so that outliers can be reviewed before bonuses are paid.

Each feature of a sale gets a surprise score: the negative log-likelihood ratio (natural log) against a typical
value, or 0 for a typical or missing one. The scores are summed, and the largest determines the main reason.

Full sale rows are shuffled once, by seller, and seller statistics are computed within those partitions. Customer
scores are precomputed from three columns, and only rare purchases are added to that shuffle. Hot keys (the few
sellers and customers with too many sales for one task) are aggregated separately into small tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hour,
    lit,
    ln,
    pmod,
    rank,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from dialtally.concurrency import run_concurrently
from dialtally.operators.skew import (
    SALT_COL,
    NUM_SALTS_COL,
    HotKeys,
    salted_join,
    partition_count_for_rows,
    with_salt,
)
from dialtally.workspace import materialize

# Seller and customer statistics are smoothed with this many average sales, so short histories carry little weight.
PRIOR_SALES = 5

# Minimum standard deviation of log quantity (about 10%), applied even if a product's order size never varies.
MIN_LOG_DEVIATION = 0.1

HOURS_PER_WEEK = 7 * 24


def score_anomalies(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Return every sale with its five surprise scores, their sum `anomaly_score`, and the `main_reason`, if any.

    The features are the quantity, given the product and the seller's usual order size; the product, given the
    seller's department; the country, given the seller; the product, given the customer; and the hour of week.
    """
    spark = sales.sparkSession
    hot_sellers = HotKeys(sales, ["caller_id"])
    hot_customers = HotKeys(sales, ["company"])
    sales_with_count = sales.withColumn("sales", lit(1))
    (
        departments,
        product_stats,
        product_shares,
        country_shares,
        hour_scores,
        num_partitions,
        *_,
    ) = run_concurrently(
        spark,
        lambda: materialize(
            activity.groupBy(col("id").alias("caller_id")).agg(
                F.min("area").alias("area")
            )
        ),
        lambda: materialize(_fit_quantity_distributions(sales)),
        lambda: _compute_shares(sales_with_count, "company", "product_sold"),
        lambda: _compute_shares(sales_with_count, "caller_id", "country"),
        lambda: _hour_surprise(sales),
        lambda: partition_count_for_rows(spark, sales.count()),
        lambda: bool(hot_sellers),
        lambda: bool(hot_customers),
    )
    regular_customer_sales, hot_customer_sales = hot_customers.split(sales)
    department_scores, hot_customer_scores, hot_seller_stats = run_concurrently(
        spark,
        lambda: _department_surprise(sales, departments, hot_sellers),
        lambda: _find_rare_products(
            _count_product_sales(hot_customer_sales, "company"),
            "company",
            product_shares,
            "key_surprise",
        ),
        lambda: _aggregate_seller_stats(
            _with_deviation(hot_sellers.split(sales)[1], product_stats)
        ),
    )
    rare_purchases = _find_rare_purchases(
        regular_customer_sales, product_shares, num_partitions
    )
    all_salts = explode(sequence(lit(0), col(NUM_SALTS_COL) - 1))
    stats_per_salt = _context_stats(
        ["caller_id", SALT_COL], "country", **_deviation_aggregates()
    )
    joined = (
        _with_deviation(
            _partition_by_seller(
                sales, rare_purchases, hot_sellers, hot_customers, num_partitions
            ),
            product_stats,
        )
        .withColumn("record", stats_per_salt)
        .join(
            hot_sellers.with_slices(departments).withColumn(SALT_COL, all_salts),
            ["caller_id", SALT_COL],
            "left",
        )
        .withColumn("market", struct("caller_id", "country"))
        .join(hot_seller_stats, "market", "left")
        .withColumn(
            "record",
            when(col("caller_id").isNotNull(), coalesce("whole_record", "record")),
        )
        .join(country_shares, "country", "left")
        .withColumn(
            "seller_surprise", _surprise("record.sales", "record.context_sales")
        )
        .join(department_scores, ["area", "product_sold"], "left")
        .join(hot_customer_scores, ["company", "product_sold"], "left")
        .withColumns(
            {
                "customer_surprise": coalesce("key_surprise", "customer_surprise"),
                "hour": _hour_of_week(),
            }
        )
        .join(hour_scores, "hour", "left")
    )
    seller_bias = (col("record.deviations") - col("deviation")) / (
        col("record.orders") - 1 + PRIOR_SALES
    )
    quantity_surprise = when(col("quantity") <= 0, col("void_surprise")).otherwise(
        (col("deviation") - seller_bias) ** 2 / 2
    )
    score_cols = {
        reason: f"{reason}_surprise"
        for reason in ("quantity", "department", "seller", "customer", "time")
    }
    scored = joined.withColumn("quantity_surprise", quantity_surprise).fillna(
        0.0, list(score_cols.values())
    )
    return scored.select(
        *sales.columns,
        *score_cols.values(),
        sum(map(col, score_cols.values())).alias("anomaly_score"),
        _main_reason(score_cols).alias("main_reason"),
    )


def _partition_by_seller(
    sales: DataFrame,
    rare_purchases: DataFrame,
    hot_sellers: HotKeys,
    hot_customers: HotKeys,
    num_partitions: int,
) -> DataFrame:
    """Repartition sales by seller and `SALT_COL`, adding `customer_surprise` to those in `rare_purchases`.

    Uses a union and a window, since a join would shuffle the sales by all of the join keys.
    """
    # Salt by customer to co-locate sales with their rare purchases. Sales of hot customers can take any salt.
    customer_salt = pmod(xxhash64("company"), col(NUM_SALTS_COL)).cast("int")
    flagged = (
        hot_customers.with_slices(sales)
        .withColumn("is_key_account", col(NUM_SALTS_COL) > 1)
        .drop(NUM_SALTS_COL)
    )
    salted_sales = with_salt(hot_sellers.with_slices(flagged)).withColumn(
        SALT_COL, when(col("is_key_account"), col(SALT_COL)).otherwise(customer_salt)
    )
    salted_purchases = (
        hot_sellers.with_slices(rare_purchases)
        .withColumn(SALT_COL, customer_salt)
        .drop(NUM_SALTS_COL)
    )
    purchase_window = Window.partitionBy(
        "caller_id", SALT_COL, "company", "product_sold"
    )
    return (
        salted_sales.select(*sales.columns, SALT_COL)
        .unionByName(salted_purchases, allowMissingColumns=True)
        .repartition(num_partitions, "caller_id", SALT_COL)
        .withColumn(
            "customer_surprise", F.max("purchase_surprise").over(purchase_window)
        )
        .filter(col("purchase_surprise").isNull())
    )


def _find_rare_purchases(
    sales: DataFrame, product_shares: DataFrame, num_partitions: int
) -> DataFrame:
    """Return seller, customer, product and `purchase_surprise` for each sale whose product is rare for the customer."""
    purchase_keys = ["caller_id", "company", "product_sold"]
    return (
        sales.select(purchase_keys)
        .dropna(subset=["company", "product_sold"])
        .repartition(num_partitions, "company")
        .withColumn("record", _context_stats(["company"], "product_sold"))
        .join(product_shares, "product_sold")
        .select(
            *purchase_keys,
            _surprise("record.sales", "record.context_sales").alias(
                "purchase_surprise"
            ),
        )
        .dropna(subset=["purchase_surprise"])
    )


def _context_stats(
    context_cols: list[str], value_col: str, **aggregates: Column
) -> Column:
    """Build a struct of window aggregates partitioned by `context_cols`.

    Its fields are `sales` (rows with the same value), `context_sales` (rows with a non-null value) and `aggregates`.
    """
    running_window = Window.partitionBy(*context_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return struct(
        # The running count includes all tied rows and the rank only the first, so this counts ties without a second sort.
        (count("*").over(running_window) - rank().over(running_window) + 1).alias(
            "sales"
        ),
        count(value_col).over(full_window).alias("context_sales"),
        *(agg.over(full_window).alias(name) for name, agg in aggregates.items()),
    )


def _aggregate_seller_stats(sales: DataFrame) -> DataFrame:
    """Compute the `_context_stats` struct per `market` (seller, country) without shuffling individual sales."""
    aggregates = {"context_sales": count("country"), **_deviation_aggregates()}
    markets = sales.groupBy("caller_id", "country").agg(
        count("*").alias("sales"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    stats = struct(
        "sales",
        *(
            F.sum(name).over(Window.partitionBy("caller_id")).alias(name)
            for name in aggregates
        ),
    )
    return materialize(
        markets.select(
            struct("caller_id", "country").alias("market"), stats.alias("whole_record")
        )
    )


def _deviation_aggregates() -> dict[str, Column]:
    return {"deviations": F.sum("deviation"), "orders": count("deviation")}


def _log_quantity() -> Column:
    return when(col("quantity") > 0, ln("quantity"))


def _fit_quantity_distributions(sales: DataFrame) -> DataFrame:
    """Fit a log-normal quantity distribution per product, and compute the surprise score of a non-positive quantity."""
    valid_count = count(_log_quantity())
    void_count = count_if(col("quantity") <= 0)
    log_sum = F.sum(_log_quantity())
    log_mean = try_divide(log_sum, valid_count)
    variance = try_divide(
        F.sum(_log_quantity() * _log_quantity()) - log_sum * log_mean, valid_count - 1
    )
    return sales.groupBy("product_sold").agg(
        log_mean.alias("usual_size"),
        sqrt(greatest(variance, lit(MIN_LOG_DEVIATION**2))).alias("size_deviation"),
        ln(try_divide(valid_count + void_count, void_count)).alias("void_surprise"),
    )


def _with_deviation(sales: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Add `deviation`, the z-score of each order's log quantity within its product."""
    z_score = (_log_quantity() - col("usual_size")) / col("size_deviation")
    return sales.join(product_stats, "product_sold", "left").withColumn(
        "deviation", z_score
    )


def _department_surprise(
    sales: DataFrame, departments: DataFrame, hot_sellers: HotKeys
) -> DataFrame:
    """Score the products that are rare for each department."""
    joined = salted_join(
        sales.select("caller_id", "product_sold"),
        departments,
        ["caller_id"],
        hot=hot_sellers,
    )
    counts = materialize(_count_product_sales(joined, "area"))
    return _find_rare_products(
        counts,
        "area",
        _compute_shares(counts, "area", "product_sold"),
        "department_surprise",
    )


def _count_product_sales(sales: DataFrame, context_col: str) -> DataFrame:
    group_keys = [context_col, "product_sold"]
    return (
        sales.dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(count("*").alias("sales"))
    )


def _find_rare_products(
    counts: DataFrame, context_col: str, shares: DataFrame, score_col: str
) -> DataFrame:
    """Filter `_count_product_sales` output to products that are rare in their context, with scores in `score_col`."""
    return materialize(
        counts.withColumn(
            "context_sales", F.sum("sales").over(Window.partitionBy(context_col))
        )
        .join(shares, "product_sold")
        .select(
            context_col,
            "product_sold",
            _surprise("sales", "context_sales").alias(score_col),
        )
        .dropna(subset=[score_col])
    )


def _compute_shares(counts: DataFrame, context_col: str, value_col: str) -> DataFrame:
    """Compute each value's `share` of total `sales`, excluding rows where `context_col` or `value_col` is null."""
    totals = materialize(
        counts.dropna(subset=[context_col, value_col])
        .groupBy(value_col)
        .agg(F.sum("sales").alias("sales"))
    )
    return totals.select(
        value_col, (col("sales") / totals.agg(F.sum("sales")).scalar()).alias("share")
    )


def _surprise(count_col: str, total_col: str) -> Column:
    """Return the negative log of a value's smoothed leave-one-out lift over its global `share`; null if lift >= 1."""
    lift = ((col(count_col) - 1) / col("share") + PRIOR_SALES) / (
        col(total_col) - 1 + PRIOR_SALES
    )
    return when(lift < 1, -ln(lift))


def _hour_of_week() -> Column:
    return weekday(col("sold_at").cast("date")) * 24 + hour("sold_at")


def _hour_surprise(sales: DataFrame) -> DataFrame:
    """Score each hour of the week by how far its sale count falls below the hourly average."""
    hours = materialize(
        sales.select(_hour_of_week().alias("hour"))
        .dropna()
        .groupBy("hour")
        .agg(count("*").alias("sales"))
    )
    lift = col("sales") * HOURS_PER_WEEK / hours.agg(F.sum("sales")).scalar()
    return hours.select("hour", greatest(-ln(lift), lit(0.0)).alias("time_surprise"))


def _main_reason(score_cols: dict[str, str]) -> Column:
    max_score = greatest(*score_cols.values())
    matches = [
        when(col(name) == max_score, reason) for reason, name in score_cols.items()
    ]
    return when(max_score > 0, coalesce(*matches))
