"""Tests for reading and writing CSV files. The malformed inputs are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from dialtally.deliveries.column_gate import MissingColumnError, load_complete_files
from dialtally.deliveries.consolidation import consolidate
from dialtally.deliveries.loading import load_tolerantly
from dialtally.deliveries.queries import csv_consolidate
from dialtally.schemas import ACTIVITY, CSV_SCHEMAS, DELIVERIES, PROFILE, SALES
from dialtally.sources.csv_sink import PartFilesSink, SingleFileSink, export_partitioned
from dialtally.sources.csv_source import read_by_header, read_csv, read_inferring_types
from dialtally.sources.filesystem import FileSystem
from dialtally.sources.tables import read_table
from tests.support import (
    make_delivery,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    make_sale,
    settings,
    create_input_df,
    write_input_tables,
)

SPECIAL_CHAR_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    "a\\",
    'a\\"b',
    "\\,\\",
    "a\nb",
    "a\rb",
    "a\r\nb",
]
SPECIAL_CHAR_TEXTS += ["#1", "a\0b", "é\U0001f600", "null"]


@pytest.mark.parametrize(
    "split_bytes", ["128m", 128, 50], ids=["whole", "mixed", "split"]
)
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, split_bytes):
    files = {
        "standard": "id,area,calls_made,calls_successful\n" + "1,IT,4,3\n" * 40,
        "reordered": ' \r\n\r\n"area",note,id\r\n"R&D, \\"new\\"",x,007\r\n\r\n"",,+8,surplus\r\n',
        "marked": "\N{ZERO WIDTH NO-BREAK SPACE}id,calls_made\n9,2.0\n10,n/a\n11,4000000000\n12",
        "header_again": "id,area\n" + "id,area\n" * 30 + "13,HR",
        "late_header": "\n" * 300 + "id\n14",
        "foreign_header": "number,department\nid,area\n15,IT\n",
        "header_only": "id,area\n",
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    expected = [
        *[(1, "IT", 4, 3)] * 40,
        (7, 'R&D, "new"', None, None),
        *(
            (employee_id, None, None, None)
            for employee_id in (8, 9, 10, 11, 12, 14, None, None)
        ),
        *[(None, "area", None, None)] * 30,
        (13, "HR", None, None),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_by_header(spark, str(tmp_path), CSV_SCHEMAS[ACTIVITY])
        assert df.schema == CSV_SCHEMAS[ACTIVITY]
        assert collect_sorted_rows(df) == sort_rows(expected)


@pytest.mark.parametrize("split_bytes", ["128m", 11])
def test_file_reader_matches_delivery_loader_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    texts = [
        "id,calls_made\n1,6\r\n2,7\r",
        "id,area\r\n3,a\rb\r\r\n3,a\r",
        "id\n4\n\r",
        "\r",
        "id\r",
        "x\nx\r\nid\r",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(
            text.encode("utf-8-sig" if i == 1 else "utf-8")
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_by_header(spark, str(tmp_path), CSV_SCHEMAS[ACTIVITY])
    deliveries_df = create_input_df(
        spark,
        DELIVERIES,
        [make_delivery(i, ACTIVITY, text) for i, text in enumerate(texts)],
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(
        load_tolerantly(deliveries_df, ACTIVITY, keep=())
    )
    assert (2, None, None, None) in collect_sorted_rows(df)


def test_file_with_unrecognized_header_is_split_across_partitions_and_logged(
    spark, tmp_path, caplog
):
    (tmp_path / "foreign.csv").write_text("Id,Area\n" + "1,IT\n" * 8000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = read_by_header(spark, str(tmp_path), CSV_SCHEMAS[ACTIVITY])
    rows_per_partition = [
        count
        for _, count in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_partition) == 8000 and max(rows_per_partition) < 2100
    assert (
        f"Column 'area' is absent from 1 file(s) of {tmp_path}, and is read as null."
        in caplog.messages
    )


def test_files_with_identical_headers_are_read_without_a_join(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text(f"area,id\nIT,{i}\n")
    df = read_by_header(spark, str(tmp_path), CSV_SCHEMAS[ACTIVITY])
    assert "Exchange" not in get_physical_plan(df)
    assert collect_sorted_rows(df) == [(i, "IT", None, None) for i in range(3)]


def test_column_validation_ignores_case_and_rejects_files_with_missing_columns(
    spark, tmp_path, caplog
):
    files = [
        make_delivery(
            1,
            SALES,
            'QUANTITY,"Id",caller_id,age,country,product_sold,company,Company\n3,7,x,,Peru,Lamp,a,b',
        ),
        make_delivery(
            2, ACTIVITY, "id,ID,area,calls_made, calls_successful\n1,1,IT,2,2"
        ),
    ]
    with pytest.raises(MissingColumnError, match=f"{ACTIVITY}.*calls_successful"):
        load_complete_files(
            create_input_df(spark, DELIVERIES, files),
            str(tmp_path),
            halt_on_missing=True,
        )
    assert os.listdir(tmp_path) == []

    tables, report_df = load_complete_files(
        create_input_df(spark, DELIVERIES, files), str(tmp_path)
    )
    assert collect_sorted_rows(report_df) == [
        (1, SALES, "", "id,quantity", True, 1, 2),
        (2, ACTIVITY, "id,calls_successful", "", False, 0, 0),
    ]
    assert collect_sorted_rows(tables[SALES]) == [
        (1, 7, None, None, None, None, "Peru", "Lamp", 3)
    ]
    assert (
        caplog.messages[-1]
        == "[employee_activity] Column 'id' is missing from 1 file(s)."
    )


def test_infers_column_types_from_values(spark, tmp_path):
    path = tmp_path / "activity.csv"
    path.write_text("calls_made,id,area,calls_successful\n-1.5,007,IT,n/a\n2,8,HR,3\n")
    assert [data_type for _, data_type in read_csv(spark, str(path)).dtypes] == [
        "double",
        "int",
        "string",
        "string",
    ]
    assert collect_sorted_rows(
        read_inferring_types(spark, str(path), CSV_SCHEMAS[ACTIVITY])
    ) == [
        (7, "IT", -1.5, None),
        (8, "HR", 2.0, 3.0),
    ]


def test_consolidated_files_contain_exactly_the_delivered_records(
    spark, awkward_folder, tmp_path
):
    deliveries_df = read_table(spark, awkward_folder, DELIVERIES)
    for dataset, path in consolidate(
        deliveries_df.repartition(3), str(tmp_path)
    ).items():
        assert len(list((tmp_path / dataset).glob("part-*"))) == 3
        merged_df = read_by_header(spark, path, CSV_SCHEMAS[dataset])
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            load_tolerantly(deliveries_df, dataset, keep=())
        )


def test_consolidation_infers_string_type_for_column_with_non_numeric_value(
    spark, tmp_path
):
    files = [
        make_delivery(
            1, ACTIVITY, "id,area,calls_made,calls_successful\n1,IT,4,3\n,,,\n"
        ),
        make_delivery(
            2, ACTIVITY, "calls_successful,calls_made,id\r\n1.5,12 pcs,4000000000"
        ),
        make_delivery(3, PROFILE, ""),
    ]
    assert collect_sorted_rows(
        csv_consolidate(spark, write_input_tables(tmp_path, {DELIVERIES: files}))
    ) == [
        (ACTIVITY, "area", "string", 3, 1),
        (ACTIVITY, "calls_made", "string", 3, 2),
        (ACTIVITY, "calls_successful", "double", 3, 2),
        (ACTIVITY, "id", "bigint", 3, 2),
    ]


@pytest.fixture(params=["plain storage", "storage that joins files"])
def any_storage(request, monkeypatch):
    """Run the test on the local filesystem, with and without simulated support for file concatenation."""

    def concatenate(_, parts, target):
        Path(target).write_bytes(b"".join(Path(part).read_bytes() for part in parts))

    if request.param == "storage that joins files":
        monkeypatch.setattr(FileSystem, "can_concatenate", lambda *_: True)
        monkeypatch.setattr(FileSystem, "concatenate", concatenate)


@pytest.mark.usefixtures("as_if_large", "any_storage")
@pytest.mark.parametrize("size", [500, 200_000])
def test_partitions_are_merged_into_one_sorted_file(spark, tmp_path, size):
    SingleFileSink().write(
        spark.range(size, numPartitions=5), f"{tmp_path}/numbers/", [desc("id")]
    )
    assert os.listdir(tmp_path / "numbers") == ["numbers.csv"]
    assert (tmp_path / "numbers/numbers.csv").read_text().split() == [
        "id",
        *map(str, reversed(range(size))),
    ]


@pytest.mark.usefixtures("any_storage")
def test_staged_file_replaces_target_only_on_commit_and_preserves_other_files(
    spark, tmp_path
):
    folder = tmp_path / "numbers"
    sink = SingleFileSink()
    sink.write(spark.range(2), str(folder))
    (folder / "notes.txt").write_text("Keep this.")

    staged = sink.stage(spark.range(0), str(folder))
    assert (folder / "numbers.csv").read_text() == "id\n0\n1\n"
    sink.commit(staged)
    assert (folder / "numbers.csv").read_text() == "id\n"
    assert sorted(os.listdir(folder)) == ["notes.txt", "numbers.csv"]


@pytest.mark.parametrize(
    "sink", [SingleFileSink(), PartFilesSink()], ids=["single", "parts"]
)
@pytest.mark.parametrize("with_line_feeds", [True, False])
def test_edge_case_values_round_trip(spark, tmp_path, sink, with_line_feeds):
    texts = [text for text in SPECIAL_CHAR_TEXTS if with_line_feeds or "\n" not in text]
    rows = (
        [(2**62, text, text * 3, 0.1 + 0.2) for text in texts]
        + [(None,) * 4] * 2
        + [(1, "x" * 50_000, None, 1e300)]
    )
    assert collect_sorted_rows(
        sink.write(create_input_df(spark, PROFILE, rows), f"{tmp_path}/profiles").read(
            spark
        )
    ) == sort_rows(rows)


def test_partitioned_export_fully_overwrites_previous_export(spark, tmp_path):
    for countries in (["Belgium", "Spain"], ["Spain", "spain", "../Spain", "", None]):
        sales_df = create_input_df(
            spark, SALES, [make_sale(country=country) for country in countries]
        )
        export = export_partitioned(sales_df, "country", str(tmp_path))
    assert len(list(tmp_path.glob("by_country/folder=*"))) == 4
    assert collect_sorted_rows(export.read(spark), "country") == [
        (None,),
        (None,),
        ("../Spain",),
        ("Spain",),
        ("spain",),
    ]
    assert {file.read_text().split("\n")[0] for file in tmp_path.rglob("*.csv")} == {
        ",".join(sales_df.columns)
    }
