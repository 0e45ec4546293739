"""Tests for jobs that read arbitrary Parquet or CSV files."""

from collections import Counter

import pandas as pd
import pytest

from tablewright import cli
from tablewright.plans import points, tables
from tablewright.sources.catalog import (
    CUSTOMERS,
    FLOWERS,
    POINT_LINES,
    read_table,
    table_path,
)
from tests.helpers import assert_same_rows, column, equal_width_bins, read_pandas, rows


def expected_cells_from_pandas(
    data_dir,
    name,
    key,
    drop=(),
    column_share=0.5,
    row_share=0.75,
    outliers=(),
    k=1.5,
    fill=None,
):
    table = read_pandas(data_dir, name).set_index(key).drop(columns=list(drop))
    table = table.dropna(axis=1, thresh=round(column_share * len(table)))
    table = table.dropna(thresh=round(row_share * table.shape[1]))
    for col_name in outliers:
        q1, q3 = table[col_name].quantile([0.25, 0.75])
        table = table[
            table[col_name].between(
                q1 - k * (q3 - q1), q3 + k * (q3 - q1), inclusive="neither"
            )
        ]
    imputers = {
        "most_frequent": lambda values: values.mode().min(),
        "constant": lambda _: "missing_value",
    }
    for col_name, values in table.items():
        method = fill.get(col_name)
        fill_value = method and (
            imputers[method](values) if method in imputers else values.agg(method)
        )
        for row_key, value in values.items():
            was_filled, value = (
                (fill_value is not None, fill_value)
                if pd.isna(value)
                else (False, value)
            )
            typed_values = (
                (None, value)
                if value is None or isinstance(value, str)
                else (float(value), None)
            )
            yield name, row_key, col_name, *typed_values, was_filled


def test_default_cleaning_rules_match_pandas(spark, data_dir, outputs):
    table_rules = tables.DEFAULT_CLEANING_RULES.items()
    expected = [
        cell
        for name, rules in table_rules
        for cell in expected_cells_from_pandas(data_dir, name, **rules)
    ]
    assert_same_rows(
        tables.prepare_flowers_and_customers(spark, data_dir, outputs.folder), expected
    )
    assert outputs.read(FLOWERS).columns == [
        "row_id",
        "sepal_width",
        "petal_length",
        "petal_width",
        "species",
    ]
    assert (
        outputs.read(CUSTOMERS)
        .filter("gender IS NULL OR spending_score IS NULL")
        .isEmpty()
    )


def test_cli_cleans_csv_file(spark, tmp_path, outputs):
    (tmp_path / "t.csv").write_text(
        "n,id,note,rare,junk\n1,1,a,,x\n2,2,,,x\n3,3,b,,x\n4,4,b,1,x\n90,5,c,,x\n"
    )
    rule_args = "--key id --drop junk --row-share 0.5 --outliers rare n --k 2 --fill note=most_frequent rare=mean"
    source_args = ["--source", str(tmp_path / "t.csv"), "--source-format", "csv"]
    cli.main(
        [
            "prepare_table",
            *source_args,
            "--output-dir",
            outputs.folder,
            *rule_args.split(),
        ]
    )
    assert_same_rows(
        outputs.read("cleaned"), [(1, 1, "a"), (2, 2, "b"), (3, 3, "b"), (4, 4, "b")]
    )
    assert rows(outputs.read("prepare_table").filter("was_filled")) == [
        ("cleaned", 2, "note", None, "b", True)
    ]


@pytest.mark.parametrize(
    "rules, error",
    [
        ({"drop": ["nope"]}, KeyError),
        ({"outliers": ["nope"]}, KeyError),
        ({"fill": {"nope": "mean"}}, KeyError),
        ({"drop": ["species"], "fill": {"species": "guess"}}, ValueError),
    ],
)
def test_rejects_unknown_columns_and_fill_methods(spark, small_data, rules, error):
    with pytest.raises(error):
        tables.prepare_table(spark, table_path(small_data, FLOWERS), "row_id", **rules)


def test_exploring_points_csv_matches_imported_table(
    spark, small_data, tmp_path, outputs
):
    # The last two lines are deliberately malformed: an unclosed quote and a mid-line carriage return.
    lines = [
        *read_pandas(small_data, POINT_LINES).sort_values("line_no").line_text,
        '"1,2',
        "1,2\r3,4",
    ]
    (tmp_path / "points.csv").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    cli.main(
        [
            "import_points",
            "--csv-path",
            str(tmp_path / "points.csv"),
            "--data-dir",
            str(tmp_path),
        ]
    )
    assert (
        column(
            read_table(spark, str(tmp_path), POINT_LINES).orderBy("line_no"),
            "line_text",
        )
        == lines
    )

    parsed = points.read_points_csv(spark, str(tmp_path)).toPandas()
    valid = parsed[parsed.status == "ok"]
    counts = [int((parsed.status == status).sum()) for status in points.PARSE_STATUSES]
    (x_bins, x_edges), (y_bins, y_edges) = equal_width_bins(valid.x), equal_width_bins(
        valid.y
    )
    bin_counts = Counter(zip(x_bins.tolist(), y_bins.tolist()))
    expected = [
        (x, y, float(x_edges[x]), float(y_edges[y]), count, *counts)
        for (x, y), count in bin_counts.items()
    ]
    assert_same_rows(
        points.explore_points_file(spark, str(tmp_path / "points.csv"), outputs.folder),
        expected,
    )
    rejected = rows(outputs.read("rejected_lines"))
    assert ("1,2\r3,4", "malformed") in rejected and len(rejected) == sum(counts[1:])
    assert outputs.read("points").count() == counts[0]


def test_cli_imports_flowers_csv(spark, tmp_path):
    (tmp_path / "iris.csv").write_text(",a,b,c,d,Species\n1,5.1,3.5,1.4,0.2,setosa\n")
    cli.main(
        [
            "import_flowers",
            "--csv-path",
            str(tmp_path / "iris.csv"),
            "--data-dir",
            str(tmp_path),
        ]
    )
    assert rows(read_table(spark, str(tmp_path), FLOWERS)) == [
        (1, 5.1, 3.5, 1.4, 0.2, "setosa")
    ]
