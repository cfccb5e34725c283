"""Fuzzy matching of company names that differ only in case, punctuation or a typo."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from dialtally.functions.text import ascii_lower
from dialtally.operators.components import connected_components
from dialtally.operators.skew import salted_join
from dialtally.sources.tables import ensure_parallelism
from dialtally.workspace import materialize

# In shorter names, a one-character difference is more likely a different company than a typo.
MIN_TYPO_LENGTH = 8

# Longer keys are shuffled as their SHA-256 digest.
_MAX_UNHASHED_KEY_LENGTH = 63


def normalize_company_name(company: Column) -> Column:
    """Lowercase A-Z and remove non-alphanumeric ASCII characters."""
    return regexp_replace(ascii_lower(company), r"[\x00-\x7F&&[^a-z0-9]]+", "")


def cluster_company_names(sales: DataFrame) -> DataFrame:
    """Return each company spelling with its cluster's most common spelling, spelling count and sale count."""
    # Punctuation-only names normalize to "", so fall back to the raw name, which can't collide with a normalized one.
    normalized_name = coalesce(
        nullif(normalize_company_name(col("company")), lit("")), "company"
    )
    spellings = materialize(
        sales.filter(col("company").isNotNull())
        .groupBy("company")
        .agg(count("*").alias("rows"))
        .withColumn("form", normalized_name)
    )
    nodes = materialize(
        spellings.select("form")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = nodes.filter(
        length(normalize_company_name(col("form"))) >= MIN_TYPO_LENGTH
    )
    components = connected_components(build_typo_edges(ensure_parallelism(candidates)))
    assignments = nodes.join(components, "node", "left").select(
        "form", coalesce("component", "node").alias("group")
    )

    members = materialize(salted_join(spellings, assignments, ["form"]).drop("form"))
    group_stats = members.groupBy("group").agg(
        min_by("company", struct(-col("rows"), "company")).alias("group_name"),
        count("*").alias("spelling_count"),
        F.sum("rows").alias("sale_count"),
    )
    return salted_join(members, group_stats, ["group"]).select(
        "company", "group_name", "spelling_count", "sale_count"
    )


def build_typo_edges(nodes: DataFrame) -> DataFrame:
    """Build edges that connect the `node` ids of normalized names at edit distance 1, without pairwise comparison.

    Each name generates match keys with a wildcard replacing each character and inserted at each position. Two names
    share a key if and only if they differ by one substitution, insertion or deletion. A key matches at most
    one name per character of the alphabet, which bounds the window partition size.
    """
    name = col("form")
    step = col("step")
    pattern = col("pattern")
    prefix = substring(name, lit(1), shiftright(step, 1))
    suffix = substr(name, shiftright(step + 1, 1) + 1)
    key = when(octet_length(pattern) <= _MAX_UNHASHED_KEY_LENGTH, pattern).otherwise(
        sha2(pattern, 256)
    )
    # Keys often share a prefix, so sorting by their hash first is much faster.
    key_window = Window.partitionBy(xxhash64("key"), "key")
    return (
        nodes.withColumn("step", explode(sequence(lit(0), 2 * length(name))))
        .withColumn("pattern", concat(prefix, lit("*"), suffix))
        .select("node", key.alias("key"))
        .select("node", F.min("node").over(key_window).alias("representative"))
        .filter(col("node") != col("representative"))
    )
