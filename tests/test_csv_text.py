"""Test CSV line parsing by round-tripping known values. All lines, including the malformed ones, are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DoubleType, IntegerType, LongType

from dialtally.deliveries.admission import VERDICTS, admit_batches
from dialtally.deliveries.loading import (
    QUARANTINE,
    judge_records,
    load_strictly,
    load_tolerantly,
)
from dialtally.functions import csv_text
from dialtally.schemas import (
    ACTIVITY,
    CSV_SCHEMAS,
    DATASETS,
    DELIVERIES,
    PROFILE,
    SALES,
)
from dialtally.sources.tables import read_table
from tests.support import make_delivery, collect_sorted_rows, settings, create_input_df

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes, so they run several times slower.
HUGE_METHOD_LIMIT = 8000


def apply_to_texts(spark, column_fn, texts: list[str]) -> list:
    indexed_df = spark.createDataFrame(
        list(enumerate(texts)), "number int, text string"
    )
    return [
        result
        for _, result in collect_sorted_rows(
            indexed_df.select("number", column_fn(col("text")))
        )
    ]


def test_random_values_round_trip_through_csv_lines(spark):
    rng = random.Random(0)

    def generate_value() -> str:
        return "".join(rng.choices('a ,"\\é\U0001f600', k=rng.randint(0, 5))).rstrip(
            "\\"
        )

    def serialize_field(text: str) -> str:
        needs_quotes = "," in text or '"' in text
        return (
            '"' + text.replace('"', '\\"') + '"'
            if needs_quotes or rng.random() < 0.3
            else text
        )

    records = [
        [generate_value() for _ in range(rng.randint(1, 5))] for _ in range(2000)
    ] + [['a"b,' * 50_000, "z"]]
    lines = [",".join(map(serialize_field, record)) for record in records]
    assert (
        apply_to_texts(
            spark,
            lambda line: transform(csv_text.fields(line), csv_text.unquote),
            lines,
        )
        == records
    )
    assert not any(apply_to_texts(spark, csv_text.has_broken_quoting, lines))


@pytest.mark.parametrize(
    "data_type, numbers",
    [
        (
            IntegerType(),
            {
                "007": 7,
                "+7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "2.0": None,
                "1e3": None,
            },
        ),
        (
            LongType(),
            {
                "4000000000": 4_000_000_000,
                "0" * 30 + "1": 1,
                str(2**63): None,
                "١": None,
            },
        ),
        (
            DoubleType(),
            {
                "1.25E5": 125_000.0,
                "-.5": -0.5,
                "5.": 5.0,
                "812,50": None,
                "1d": None,
                "NaN": None,
            },
        ),
    ],
)
def test_parses_only_well_formed_in_range_numbers(spark, data_type, numbers):
    expected = {**numbers, " 7": None, "7\n": None, "n/a": None, "-": None}
    assert apply_to_texts(
        spark, lambda text: csv_text.parse(text, data_type), list(expected)
    ) == list(expected.values())


@pytest.mark.parametrize("load", [load_tolerantly, judge_records])
def test_codegen_for_widest_schema_stays_within_jit_limit(spark, empty_folder, load):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        stages = (
            load(read_table(spark, empty_folder, DELIVERIES), SALES)
            ._jdf.queryExecution()
            .debug()
            .codegenToSeq()
        )
    method_sizes = [
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    ]
    assert 0 < max(method_sizes) <= HUGE_METHOD_LIMIT


def test_strict_load_routes_every_record_to_target_table_or_quarantine(spark, tmp_path):
    lines = [
        "",
        "name,id,address,sales_amount,note",
        "Ann,1,,2.5,x",
        "Bo,2,,n/a,x",
        "Cy,3",
        '"Di,4,,1,x',
        'E"d,5,,1,x',
    ]
    files = [
        make_delivery(1, PROFILE, "\r\n".join(lines)),
        make_delivery(2, ACTIVITY, "id,area\n1,IT\n"),
    ]
    tables = load_strictly(create_input_df(spark, DELIVERIES, files), str(tmp_path))
    assert collect_sorted_rows(tables[PROFILE]) == [(1, 3, 1, "Ann", None, 2.5)]
    assert (
        collect_sorted_rows(tables[ACTIVITY])
        == collect_sorted_rows(tables[SALES])
        == []
    )
    assert collect_sorted_rows(tables[QUARANTINE], "file_id", "line_no", "reason") == [
        (1, 4, "bad_number"),
        *((1, line_no, "field_count") for line_no in (5, 6, 7)),
        (2, 2, "bad_header"),
    ]


def test_loads_only_latest_files_from_valid_batches(spark, tmp_path):
    records = {
        ACTIVITY: "1,IT,4,3",
        PROFILE: '1,Ann,"Dijk, 1, 3022 MN",2.5',
        SALES: "9,1,Acme,Bo,40,Spain,Lamp,2",
    }
    texts = {
        dataset: f"{','.join(CSV_SCHEMAS[dataset].names)}\n{record}"
        for dataset, record in records.items()
    }
    negative_quantity_csv = texts[SALES].replace("Lamp,2", "Lamp,-2")
    batches = {
        1: [(SALES, negative_quantity_csv), *texts.items()],
        2: [*texts.items(), (SALES, negative_quantity_csv)],
        3: [(ACTIVITY, texts[ACTIVITY])],
    }
    files = [
        make_delivery(
            10 * batch_id + file_index,
            dataset,
            text,
            batch_id=batch_id,
            expected_rows=1,
        )
        for batch_id, batch_files in batches.items()
        for file_index, (dataset, text) in enumerate(batch_files)
    ]
    tables = admit_batches(create_input_df(spark, DELIVERIES, files), str(tmp_path))
    assert collect_sorted_rows(tables[VERDICTS], "batch_id", "failed_checks") == [
        (1, ""),
        (2, "14"),
        (3, "8,9"),
    ]
    assert [
        collect_sorted_rows(tables[dataset], "file_id") for dataset in DATASETS
    ] == [[(11,)], [(12,)], [(13,)]]
