"""Tests for CSV round trips, schema inference and parsing."""

import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablewright.operators.columns import data_columns
from tablewright.plans.flowers import load_flower_export
from tablewright.sources.csv import export_csv, parse_number_lines, scan_csv
from tablewright.sources.formats import LosslessCsv
from tablewright.sources.outputs import Outputs
from tablewright.workspace import create_constant_table, new_temp_path
from tests.awkward_tables import ADVERSARIAL_STRINGS
from tests.helpers import assert_same_rows, rows

# Synthetic test data: short strings built from characters that are special to a CSV parser.
texts_strategy = st.lists(
    st.text('ab ,"\\\n\r\t\0%25N#\x85 ', max_size=6) | st.none(),
    min_size=60,
    max_size=100,
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(texts_strategy)
@example([None, "x" * 100_000, *ADVERSARIAL_STRINGS])
def test_lossless_csv_round_trips_arbitrary_strings(spark, values):
    expected = [(text, row_id, text) for row_id, text in enumerate(values)]
    source_df = create_constant_table(
        spark, expected, "first string, id int, last string"
    )
    assert_same_rows(
        Outputs(spark).table("text", LosslessCsv()).write(source_df), expected
    )


def test_lossless_csv_preserves_numeric_and_temporal_precision(table, outputs):
    expected = [
        (
            2**63 - 1,
            0.1 + 0.2,
            datetime.date(2017, 1, 1),
            datetime.datetime(2017, 1, 1, 0, 0, 0, 1),
        ),
        (-(2**63), -5e-324, datetime.date(1000, 2, 28), None),
        (None, None, None, None),
    ]
    source_df = table("a bigint, b double, c date, d timestamp_ntz", *expected)
    stored_df = outputs.table("numbers", LosslessCsv()).write(source_df)
    assert stored_df.dtypes == source_df.dtypes and set(rows(stored_df)) == set(
        expected
    )


@few_examples
@given(texts_strategy)
@example([None, "text", *ADVERSARIAL_STRINGS])
def test_export_csv_round_trips_except_empty_strings_become_null(spark, values):
    export_dir = new_temp_path(spark, "export")
    source_df = create_constant_table(
        spark,
        [(text, row_id) for row_id, text in enumerate(values)],
        "text string, id int",
    )
    export_csv(source_df.repartition(3), export_dir, row_key="id")
    expected = [(row_id, text or None) for row_id, text in enumerate(values)]
    assert_same_rows(scan_csv(spark, export_dir, text_columns=["text"]), expected)


def test_scan_csv_infers_schema_and_supports_first_column_as_key(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b",size,code,day\r\n0,1,007,2017-01-31\r\n")
    (tmp_path / "b.csv").write_bytes(b",size,code,day\n1,2.5,8,\n")
    df = scan_csv(
        spark,
        str(tmp_path),
        names=["id", "area", "code", "day"],
        keyed=True,
        text_columns=["code"],
    )
    assert df.dtypes == [
        ("id", "bigint"),
        ("area", "double"),
        ("code", "string"),
        ("day", "date"),
    ]
    assert data_columns(df) == ["area", "code", "day"]
    assert_same_rows(
        df, [(0, 1.0, "007", datetime.date(2017, 1, 31)), (1, 2.5, "8", None)]
    )


def test_load_flower_export_applies_schema_and_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "whole.csv").write_text(
        ",Sepal.Length,Sepal.Width,Petal.Length,Petal.Width,Species\n1,5,,1.4,0.2,01\n"
    )
    assert rows(load_flower_export(spark, str(tmp_path / "whole.csv"))) == [
        (1, 5.0, None, 1.4, 0.2, "01")
    ]
    (tmp_path / "short.csv").write_text(",Sepal.Length\n1,5\n")
    with pytest.raises(ValueError, match="6 names were given for 2 columns"):
        load_flower_export(spark, str(tmp_path / "short.csv"))


def test_parse_number_lines_classifies_ok_incomplete_and_malformed_lines(table):
    # Synthetic test data: some of these lines are intentionally malformed.
    lines = ["x,y", "", ' "1.5" ,-2e1\r', "NA,3", "12.5d,1", "inf,1", "1,2,3", "1"]
    parsed_df = parse_number_lines(
        table("n int, line string", *enumerate(lines)), "line", ["x", "y"]
    )
    malformed_rows = [
        (line_number, None, None, "malformed") for line_number in range(4, 8)
    ]
    assert rows(parsed_df) == [
        (2, 1.5, -20.0, "ok"),
        (3, None, 3.0, "incomplete"),
        *malformed_rows,
    ]


def test_large_file_is_split_into_partitions_unless_it_has_multiline_values(
    spark, tmp_path
):
    csv_text = "id,note\n" + "".join(
        f'{number},"a ""quoted"", long note {"x" * 500}"\n' for number in range(20_000)
    )
    (tmp_path / "plain.csv").write_text(csv_text)
    (tmp_path / "broken.csv").write_text(csv_text + '20000,"two\nlines"\n')
    partition_ids_df = scan_csv(spark, str(tmp_path / "plain.csv")).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        partition_ids_df.count() == 20_000 and partition_ids_df.distinct().count() > 1
    )
    assert rows(
        scan_csv(spark, str(tmp_path / "broken.csv")).filter("id >= 20000")
    ) == [(20_000, "two\nlines")]
