"""Detection of people who were rehired and therefore have multiple employee ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim

from dialtally.functions.addresses import extract_first_postcode
from dialtally.functions.text import ascii_lower
from dialtally.operators.components import connected_components
from dialtally.operators.skew import salted_join
from dialtally.operators.unions import union_all
from dialtally.workspace import materialize


def find_duplicate_people(*sources: DataFrame) -> DataFrame:
    """Return each id of a person with multiple ids, along with that person's smallest id and id count.

    Sources must have `id`, `name` and `address`. Two ids match if they ever had the same name and postcode. Matching
    is transitive, so it can connect ids that never shared an address. A shared name alone is not a match.
    """
    match_keys = ["name", "postcode"]
    records = materialize(
        union_all(source.select("id", "name", "address") for source in sources)
        .select(
            "id",
            ascii_lower(trim("name")).alias("name"),
            extract_first_postcode(col("address")).alias("postcode"),
        )
        .filter(col("id").isNotNull() & (col("name") != "") & (col("postcode") != ""))
    )
    duplicate_keys = (
        records.groupBy(*match_keys)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    edges = salted_join(records, duplicate_keys, match_keys).select("id", "first_id")
    members = connected_components(edges).toDF("id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"]).select(
        "id", "group_id", "group_size"
    )
