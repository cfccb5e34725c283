"""Names and schemas of the business tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACTIVITY = "employee_activity"
PROFILE = "employee_profile"
SALES = "phone_sales"
UPDATES = "employee_updates"
DELIVERIES = "csv_deliveries"
RULES = "quality_rules"

# Report input datasets, in validation order.
DATASETS = (ACTIVITY, PROFILE, SALES)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACTIVITY_VALUES = {"area": _TEXT, "calls_made": _INT, "calls_successful": _INT}
_PROFILE_VALUES = {"name": _TEXT, "address": _TEXT, "sales_amount": _DOUBLE}
_SALE_VALUES = {
    "caller_id": _LONG,
    "company": _TEXT,
    "recipient": _TEXT,
    "age": _INT,
    "country": _TEXT,
    "product_sold": _TEXT,
    "quantity": _INT,
}

# Expected CSV schema for each dataset. CSV files have no timestamp columns.
CSV_SCHEMAS = {
    ACTIVITY: _schema(id=_LONG, **_ACTIVITY_VALUES),
    PROFILE: _schema(id=_LONG, **_PROFILE_VALUES),
    SALES: _schema(id=_LONG, **_SALE_VALUES),
}

TABLE_SCHEMAS = {
    ACTIVITY: CSV_SCHEMAS[ACTIVITY],
    PROFILE: CSV_SCHEMAS[PROFILE],
    SALES: _schema(id=_LONG, **_SALE_VALUES, sold_at=_TIME, received_at=_TIME),
    UPDATES: _schema(
        change_id=_LONG,
        id=_LONG,
        change_kind=_TEXT,
        **_ACTIVITY_VALUES,
        **_PROFILE_VALUES,
        changed_at=_TIME,
        logged_at=_TIME,
    ),
    DELIVERIES: _schema(
        file_id=_LONG,
        batch_id=_LONG,
        dataset=_TEXT,
        file_name=_TEXT,
        delivered_at=_TIME,
        expected_rows=_LONG,
        csv_text=_TEXT,
    ),
    RULES: _schema(
        rule_id=_LONG,
        dataset=_TEXT,
        check_kind=_TEXT,
        column_name=_TEXT,
        argument=_TEXT,
        expected=_LONG,
    ),
}

SALE_COLUMNS = tuple(TABLE_SCHEMAS[SALES].names)
EMPLOYEE_VALUES = (*_ACTIVITY_VALUES, *_PROFILE_VALUES)

# The two widest sales columns, which no check or report reads.
UNREPORTED_COLUMNS = ("company", "recipient")
