"""Parsing of non-standard addresses into their components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, nullif, regexp_extract, upper, when

from dialtally.functions.addresses import COMMON_ADDRESS_PATTERN, normalize_whitespace


def standardize_addresses(df: DataFrame, column: str = "address") -> DataFrame:
    """Parse addresses into `street`, `house_number`, `postcode` and `town` columns, and add a parse `status`."""

    def extract_group(group: int) -> Column:
        return nullif(regexp_extract("_tidy", COMMON_ADDRESS_PATTERN, group), lit(""))

    status = (
        when(col(column).isNull(), "missing")
        .when(col("postcode").isNull(), "unparsed")
        .when(col("street").isNull(), "no_street")
        .otherwise("full")
    )
    components = {
        "street": extract_group(1),
        "house_number": extract_group(2),
        "postcode": concat(extract_group(3), lit(" "), upper(extract_group(4))),
        "town": extract_group(5),
    }
    normalized = df.withColumn("_tidy", normalize_whitespace(col(column)))
    return normalized.withColumns(components).withColumn("status", status).drop("_tidy")
