"""The management reports, as transformations from the input tables to unordered DataFrames.

Each report is defined over an inner join, which fans out when an id is duplicated on both sides. Only the
mailing list needs every joined row. The other reports pre-aggregate or select candidates before joining.

The sales reports join only the employee table they need, so a caller who is missing from the other one is
still included. String comparisons are always exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

from dialtally.functions import addresses
from dialtally.functions.numbers import format_percent, success_rate
from dialtally.operators.employees import (
    join_employees,
    profiles_by_department,
    aggregate_sales_by,
)
from dialtally.operators.ranking import top_n_with_ties
from dialtally.operators.skew import salted_join

HOME_COUNTRY = "Netherlands"
BONUS_RATE = 0.75


def seller_order() -> list[Column | str]:
    """Return the seller sort order: sales amount descending, then tie-breakers for deterministic results."""
    return [
        desc("sales_amount"),
        "id",
        "calls_made",
        "calls_successful",
        "name",
        "address",
    ]


def profile_order() -> list[Column | str]:
    """Return `seller_order` restricted to profile columns. The top n joined rows all come from the top n profiles."""
    return [desc("sales_amount"), "id", "name", "address"]


def top_sellers(
    activity: DataFrame, profile: DataFrame, area: str = "IT", top_n: int = 100
) -> DataFrame:
    """Return the `top_n` employees of one department by sales amount."""
    members = activity.filter(col("area") == area)
    candidates = (
        profiles_by_department(members, profile)
        .select(profile.columns)
        .orderBy(*profile_order())
        .limit(top_n)
    )
    return members.join(candidates, "id").orderBy(*seller_order()).limit(top_n)


def split_addresses(df: DataFrame, column: str = "address") -> DataFrame:
    """Add the postcode of an address as `zip_code`, and the rest of it as `street_address`."""
    address = col(column)
    return df.withColumns(
        {
            "street_address": addresses.remove_postcodes(address),
            "zip_code": addresses.extract_first_postcode(address),
        }
    )


def mailing_list(
    activity: DataFrame, profile: DataFrame, area: str = "Marketing"
) -> DataFrame:
    """Return the street address and postcode of each employee in a department, for mailing gifts."""
    members = join_employees(activity.filter(col("area") == area), profile)
    return split_addresses(members).select("street_address", "zip_code")


def department_metrics(
    revenue: Column, calls_made: Column, calls_successful: Column
) -> list[Column]:
    """Return a department's revenue and call success rate columns, formatted for reporting.

    The rate is total successful calls over total calls, so employees are weighted by call volume.
    """
    rate = format_percent(try_divide(calls_successful, calls_made))
    return [
        F.round(revenue, 2).alias("total_sales_amount"),
        rate.alias("call_success_rate"),
    ]


def department_breakdown(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute revenue and call success rate per department."""
    call_cols = ["calls_made", "calls_successful"]
    calls = activity.groupBy("id", "area").agg(
        count("*").alias("activity_rows"),
        *(F.sum(column).alias(column) for column in call_cols),
    )
    revenue = profile.groupBy("id").agg(
        count("*").alias("profile_rows"), F.sum("sales_amount").alias("revenue")
    )
    # Reproduce the join fan-out by weighting each value by its id's row count in the other table.
    weighted = calls.join(revenue, "id").select(
        "area",
        (col("revenue") * col("activity_rows")).alias("sales_amount"),
        *((col(column) * col("profile_rows")).alias(column) for column in call_cols),
    )
    return weighted.groupBy("area").agg(
        *department_metrics(*map(F.sum, ["sales_amount", *call_cols]))
    )


def rank_performers(
    activity: DataFrame, profile: DataFrame, cutoff: float = BONUS_RATE, top_n: int = 3
) -> DataFrame:
    """Rank each department's top employees with a `success_rate` strictly above `cutoff`, breaking ties by revenue.

    A first pass ranks on each id's maximum revenue, so only a few candidates are joined to the full profiles.
    """
    rank_order = [desc("success_rate"), desc("sales_amount")]
    success_rates = activity.select("id", "area", success_rate().alias("success_rate"))
    max_revenue = profile.groupBy("id").agg(F.max("sales_amount").alias("sales_amount"))
    eligible = salted_join(
        success_rates.filter(col("success_rate") > cutoff), max_revenue, ["id"]
    )
    candidates = top_n_with_ties(eligible, ["area"], rank_order, top_n).select(
        success_rates.columns
    )
    return top_n_with_ties(candidates.join(profile, "id"), ["area"], rank_order, top_n)


def top_performers(
    activity: DataFrame, profile: DataFrame, cutoff: float = BONUS_RATE, top_n: int = 3
) -> DataFrame:
    """Format the result of `rank_performers` for reporting, with the success rate as a percentage."""
    percent = format_percent(col("success_rate")).alias("success_rate_pct")
    return rank_performers(activity, profile, cutoff, top_n).select(
        "area", "name", percent, "sales_amount", "rank"
    )


def product_units(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Sum the units sold per department and product."""
    return aggregate_sales_by(sales, activity, "area", ["product_sold"]).select(
        "area", "product_sold", "total_quantity"
    )


def rank_products(units: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each department's best-selling products, given the output of `product_units`."""
    return top_n_with_ties(units, ["area"], [desc("total_quantity")], top_n)


def top_products(
    sales: DataFrame, activity: DataFrame, country: str = HOME_COUNTRY, top_n: int = 3
) -> DataFrame:
    """Return each department's best-selling products in one country."""
    return rank_products(
        product_units(sales.filter(col("country") == country), activity), top_n
    )


def seller_units(
    sales: DataFrame, profile: DataFrame, seller_key: str = "name"
) -> DataFrame:
    """Sum the units sold per country and seller.

    By "name", employees who share a name are merged and duplicate profiles fan out. By "id", each sale counts once.
    """
    sellers = profile.select("id").distinct() if seller_key == "id" else profile
    return aggregate_sales_by(sales, sellers, seller_key, ["country"]).select(
        "country", seller_key, "total_quantity"
    )


def top_sellers_by_country(units: DataFrame) -> DataFrame:
    """Return the top seller in each country, including ties, given the output of `seller_units`."""
    return top_n_with_ties(units, ["country"], [desc("total_quantity")], 1).drop("rank")


def best_salespeople(
    sales: DataFrame, profile: DataFrame, seller_key: str = "name"
) -> DataFrame:
    """Return the sellers with the most units sold in each country."""
    return top_sellers_by_country(seller_units(sales, profile, seller_key))
