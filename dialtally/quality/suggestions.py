"""Infer data quality rules by profiling: a constraint that nearly all rows satisfy probably applies to all of them.

Suggestions use the format of the data stewards' rule table, so one can be adopted by copying it there.
`within_range` rules only run where `configured.ALL_KINDS` is enabled.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    percentile_approx,
    regexp_replace,
    replace,
    signum,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, TimestampNTZType

from dialtally.concurrency import run_concurrently
from dialtally.functions.numbers import sum_or_zero
from dialtally.functions.times import epoch_seconds
from dialtally.operators.unions import union_all, union_labelled
from dialtally.quality.profiling import finite_number, has_value, value_counts
from dialtally.quality.rules import (
    AtMost,
    Matches,
    NonNegative,
    NotNull,
    References,
    Unique,
    WithinRange,
)
from dialtally.sources.tables import Tables
from dialtally.workspace import materialize

# Rare formats and labels are treated as errors: those below their minimum share of rows, and labels below 1% of
# the column's average label frequency. This also caps the lists at 1,000 formats and 100,000 labels.
MIN_SHAPE_SHARE = 0.001
MIN_LABEL_SHARE = 0.00001
MIN_SHARE_OF_AVERAGE_LABEL = 0.01

# A column is categorical if a 50% sample of its rows is expected to contain this share of its distinct labels.
CLOSED_SET_SHARE = 0.97

# An ordering rule is only informative if independent columns with the same distributions would violate it on at
# least this share of rows, and at least this many times as often as observed.
MIN_VIOLATION_PROBABILITY = 0.05
MIN_ORDERING_LIFT = 10
_QUANTILES = [(i + 0.5) / 100 for i in range(100)]

# Small counts overlap with low ids by coincidence, so a foreign key must cover this share of the parent's keys.
MIN_KEY_COVERAGE = 0.25

# The valid range extends the 5th-95th percentile interval by this many widths on each side.
# A non-negative lower bound is never extended below zero.
RANGE_MARGIN = 3

# Histogram bins are about 1% wide, so any column produces fewer than 150,000 bins.
_BINS_PER_LOG_UNIT = 100

# Tokens used to derive a string's format: a sequence of words and a sequence of digits.
_WORDS = r"\p{L}(?:[ .'-]*+[\p{L}\p{M}])*+"
_DIGITS = "[0-9]++"

_COLUMN_KEYS = ["dataset", "column_name"]


def suggest_rules(
    tables: Tables, configured_rules: DataFrame, min_confidence: float = 0.95
) -> DataFrame:
    """Suggest rules that at least `min_confidence` of the rows satisfy, excluding those in `configured_rules`.

    `violations` is the exact count a rule would report on the current data; `checked_rows` counts the rows evaluated.
    """
    counts, pair_stats = run_concurrently(
        configured_rules.sparkSession,
        lambda: materialize(
            union_labelled(
                {name: value_counts(df) for name, df in tables.items()}, "dataset"
            )
        ),
        lambda: materialize(
            union_labelled(
                {name: _compare_column_pairs(df) for name, df in tables.items()},
                "dataset",
            )
        ),
    )
    column_stats = materialize(_describe_columns(counts, min_confidence))
    confidence = 1 - try_divide("violations", "checked_rows")
    fk_rules = materialize(
        _suggest_foreign_key_rules(counts, column_stats).filter(
            confidence >= min_confidence
        )
    )

    # Exclude key columns from range and ordering rules: the magnitude of an id is meaningless.
    key_columns = (
        column_stats.filter("is_key")
        .select(_COLUMN_KEYS)
        .union(fk_rules.select(_COLUMN_KEYS))
    )
    magnitude_rules = (
        _suggest_range_rules(counts)
        .unionByName(_suggest_ordering_rules(pair_stats))
        .join(key_columns, _COLUMN_KEYS, "left_anti")
        .join(
            key_columns.toDF("dataset", "argument"),
            ["dataset", "argument"],
            "left_anti",
        )
    )
    candidates = union_all(
        [
            _suggest_column_rules(column_stats),
            fk_rules,
            magnitude_rules,
            _suggest_allowed_value_rules(counts, column_stats),
            _suggest_format_rules(counts, column_stats),
        ]
    )
    rule_key = _rule_key().alias("identity")
    return (
        candidates.select("*", confidence.alias("confidence"), rule_key)
        .filter(col("confidence") >= min_confidence)
        .join(configured_rules.select(rule_key), "identity", "left_anti")
        .drop("identity")
    )


def _rule_key() -> Column:
    takes_argument = col("check_kind").isin(
        AtMost.kind, Matches.kind, References.kind, WithinRange.kind
    )
    return struct(
        *_COLUMN_KEYS,
        "check_kind",
        when(takes_argument, col("argument")).alias("argument"),
    )


def _suggestion_columns(
    kind: str,
    basis: str,
    argument: Column | None,
    checked_rows: Column,
    violations: Column,
) -> list[Column]:
    return [
        col("dataset"),
        lit(kind).alias("check_kind"),
        col("column_name"),
        lit(argument).cast("string").alias("argument"),
        lit(basis).alias("basis"),
        checked_rows.alias("checked_rows"),
        violations.alias("violations"),
    ]


def _compare_column_pairs(df: DataFrame) -> DataFrame:
    """For each pair of same-typed numeric or timestamp columns, count the rows where the first exceeds `other`.

    `chance` is the probability of this if the columns were independent, estimated from their quantiles.
    """

    def approx_quantiles(column: str) -> Column:
        is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
        numeric_value = (
            epoch_seconds(col(column)) if is_timestamp else col(column).cast("double")
        )
        return percentile_approx(numeric_value, _QUANTILES, 200)

    def compare_pair(column: str, other: str) -> Column:
        exceeds = col(column) > col(other)
        counts = count(exceeds), count_if(exceeds)
        return struct(
            lit(column),
            lit(other),
            *counts,
            approx_quantiles(column),
            approx_quantiles(other),
        )

    comparable = [
        field
        for field in df.schema
        if isinstance(field.dataType, (NumericType, TimestampNTZType))
    ]
    pairs = [
        compare_pair(a.name, b.name)
        for a, b in permutations(comparable, 2)
        if a.dataType == b.dataType
    ]
    fields_ddl = "column_name: string, other: string, compared: long, exceeding: long"
    pairs_type = (
        f"array<struct<{fields_ddl}, ours: array<double>, theirs: array<double>>>"
    )
    pair_stats = df.agg(
        count("*"), array(*pairs).cast(pairs_type).alias("pairs")
    ).select(inline("pairs"))
    exceeded = flatten(
        transform("ours", lambda value: F.filter("theirs", lambda other: value > other))
    )
    return pair_stats.withColumn("chance", size(exceeded) / len(_QUANTILES) ** 2).drop(
        "ours", "theirs"
    )


def _describe_columns(counts: DataFrame, min_confidence: float) -> DataFrame:
    row_count = col("rows")
    numeric_value = coalesce("real", "integer")
    # Amounts, timestamps and free text can be unique by coincidence, so they are not key candidates.
    is_id_like = (count("real") + count("time") == 0) & (
        2 * count_if(col("text").contains(" ")) <= count("*")
    )
    return (
        counts.groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(when(has_value(), row_count)).alias("filled"),
            F.sum(row_count - 1).alias("surplus"),
            count_if(has_value()).alias("values"),
            sum_or_zero(when(numeric_value.isNotNull(), row_count)).alias("numbers"),
            sum_or_zero(when(numeric_value < 0, row_count)).alias("negatives"),
            is_id_like.alias("can_identify"),
        )
        .withColumn(
            "is_key",
            col("can_identify")
            & (1 - col("surplus") / col("row_count") >= min_confidence),
        )
    )


def _suggest_column_rules(column_stats: DataFrame) -> DataFrame:
    row_count = col("row_count")
    return union_all(
        [
            column_stats.select(
                _suggestion_columns(
                    NotNull.kind,
                    "completeness",
                    None,
                    row_count,
                    row_count - col("filled"),
                )
            ),
            column_stats.filter("is_key").select(
                _suggestion_columns(Unique.kind, "key", None, row_count, col("surplus"))
            ),
            column_stats.select(
                _suggestion_columns(
                    NonNegative.kind, "range", None, col("numbers"), col("negatives")
                )
            ),
        ]
    )


def _suggest_range_rules(counts: DataFrame) -> DataFrame:
    """Suggest a range for each numeric column, using a log-scale histogram to exclude outliers."""
    value = finite_number()
    row_count = col("rows")
    bin_min = col("least")
    bin_max = col("most")
    histogram = (
        counts.filter(coalesce("real", "integer").isNotNull())
        .groupBy(
            *_COLUMN_KEYS,
            floor(_BINS_PER_LOG_UNIT * signum(value) * log1p(F.abs(value))).alias(
                "step"
            ),
        )
        .agg(
            F.sum(row_count).alias("rows"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
    )
    window = Window.partitionBy(*_COLUMN_KEYS)
    cumulative_share = F.sum(row_count).over(window.orderBy("step")) / F.sum(
        row_count
    ).over(window)
    p05 = F.min(when(col("reached") >= 0.05, bin_min)).over(window)
    p95 = F.min(when(col("reached") >= 0.95, bin_max)).over(window)
    margin = RANGE_MARGIN * (p95 - p05)
    is_inlier = col("plausible")
    non_null_count = col("filled")
    lower_bound = greatest(p05 - margin, when(p05 >= 0, 0))
    ranges = (
        histogram.withColumn("reached", cumulative_share)
        .withColumn("plausible", (bin_max >= lower_bound) & (bin_min <= p95 + margin))
        .groupBy(*_COLUMN_KEYS)
        .agg(
            concat_ws(
                " to ", F.min(when(is_inlier, bin_min)), F.max(when(is_inlier, bin_max))
            ).alias("span"),
            F.sum(row_count).alias("filled"),
            sum_or_zero(when(is_inlier, row_count)).alias("inside"),
        )
    )
    return ranges.select(
        _suggestion_columns(
            WithinRange.kind,
            "range",
            col("span"),
            non_null_count,
            non_null_count - col("inside"),
        )
    )


def _suggest_ordering_rules(pair_stats: DataFrame) -> DataFrame:
    """Suggest `column <= other` rules, skipping those already implied by the columns' ranges."""
    row_count = col("compared")
    violations = col("exceeding")
    probability = col("chance")
    informative_pairs = pair_stats.filter(
        (probability >= MIN_VIOLATION_PROBABILITY)
        & (probability * row_count >= MIN_ORDERING_LIFT * violations)
    )
    return informative_pairs.select(
        _suggestion_columns(
            AtMost.kind, "ordering", col("other"), row_count, violations
        )
    )


def _suggest_foreign_key_rules(counts: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Suggest foreign key rules for columns whose values match another table's key.

    Grouping by value finds all inclusion dependencies in one shuffle. Each group has at most one entry per column.
    """
    occurrence = struct(*_COLUMN_KEYS, "rows")
    shared_values = (
        counts.filter(col("integer").isNotNull() | col("text").isNotNull())
        .groupBy("integer", "text")
        .agg(collect_list(occurrence).alias("holders"))
        .filter(size("holders") > 1)
    )
    parent_cols = ["parent", "parent_column"]
    key_columns = (
        column_stats.filter("is_key")
        .select(*_COLUMN_KEYS, "values")
        .toDF(*parent_cols, "keys")
    )
    candidates = (
        shared_values.select(
            "holders", inline("holders").alias(*parent_cols, "parent_rows")
        )
        .join(
            broadcast(key_columns), parent_cols
        )  # Safe to broadcast: one row per key column.
        .select(*key_columns.columns, inline("holders"))
        .filter(col("dataset") != col("parent"))
        .groupBy(*_COLUMN_KEYS, concat_ws(".", *parent_cols).alias("target"))
        .agg(
            F.sum("rows").alias("found"), (count("*") / F.max("keys")).alias("coverage")
        )
        .filter(col("coverage") >= MIN_KEY_COVERAGE)
    )
    row_count = col("row_count")
    return candidates.join(column_stats, _COLUMN_KEYS).select(
        _suggestion_columns(
            References.kind, "link", col("target"), row_count, row_count - col("found")
        )
    )


def _suggest_allowed_value_rules(
    counts: DataFrame, column_stats: DataFrame
) -> DataFrame:
    """Suggest allowed values for categorical columns of any cardinality, using each label's most frequent spelling."""
    top_spelling = F.max(struct("rows", "text"))
    row_count = col("rows")
    labels = materialize(
        counts.filter(col("text").isNotNull())
        .groupBy(*_COLUMN_KEYS, lower(trim("text")).alias("label"))
        .agg(
            top_spelling["text"].alias("text"),
            top_spelling["rows"].alias("rows"),
            F.sum(row_count).alias("all_spellings"),
        )
        .drop("label")
    )
    categorical_columns = (
        labels.groupBy(*_COLUMN_KEYS)
        .agg(
            avg(1 - 0.5 ** col("all_spellings")).alias("seen_in_half"),
            avg(row_count).alias("average"),
        )
        .filter(col("seen_in_half") >= CLOSED_SET_SHARE)
    )
    alternatives = (
        labels.join(
            broadcast(categorical_columns), _COLUMN_KEYS
        )  # Safe to broadcast: one row per column.
        .filter(row_count >= MIN_SHARE_OF_AVERAGE_LABEL * col("average"))
        .withColumn("choice", _escape_regex(col("text")))
    )
    return _suggest_pattern_rules(
        alternatives, column_stats, MIN_LABEL_SHARE, "allowed values"
    )


def _suggest_format_rules(counts: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Suggest format rules from the common patterns of words, digits and punctuation in each string column."""
    format_mask = regexp_replace(regexp_replace("text", _WORDS, "w"), _DIGITS, "1")
    pattern = replace(
        replace(_escape_regex(col("outline")), lit("1"), lit(_DIGITS)),
        lit("w"),
        lit(_WORDS),
    )
    formats = (
        counts.filter(
            col("text") == trim("text")
        )  # Leading and trailing spaces are never valid.
        .groupBy(*_COLUMN_KEYS, format_mask.alias("outline"))
        .agg(F.sum("rows").alias("rows"))
        .withColumn("choice", pattern)
    )
    return _suggest_pattern_rules(formats, column_stats, MIN_SHAPE_SHARE, "shape")


def _suggest_pattern_rules(
    alternatives: DataFrame, column_stats: DataFrame, min_share: float, basis: str
) -> DataFrame:
    """Combine each column's frequent `alternatives`, which must be mutually exclusive regexes, into one rule."""
    non_null_count = col("filled")
    frequent = (
        alternatives.join(
            broadcast(column_stats), _COLUMN_KEYS
        )  # Safe to broadcast: one row per column.
        .filter((col("rows") > 1) & (col("rows") >= min_share * non_null_count))
        .groupBy(*_COLUMN_KEYS, "filled")
        .agg(
            sort_array(collect_list("choice")).alias("choices"),
            F.sum("rows").alias("covered"),
        )
    )
    pattern = concat(lit(r"\A(?:"), array_join("choices", "|"), lit(r")\z"))
    return frequent.select(
        _suggestion_columns(
            Matches.kind,
            basis,
            pattern,
            non_null_count,
            non_null_count - col("covered"),
        )
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
