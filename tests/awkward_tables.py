"""Generate edge-case copies of the source tables that still satisfy their data contracts."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources import catalog

# Synthetic test data: strings that often break CSV handling, SQL parsing and column naming.
ADVERSARIAL_STRINGS = [
    "",
    " ",
    "  padded\t",
    "NULL",
    "NA",
    "\\N",
    "007",
    "1e5",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "100%25 %0A",
    "it's `quoted`.${env:HOME}",
    "#comment",
    "\ufeffmarked",
    "e\u0301 \u00e9 \uff5e \U0001f3e0",
]

# Synthetic test data: CSV export lines that are deliberately malformed or barely valid.
ADVERSARIAL_LINES = [
    "\r",
    "x,y\r",
    "x,y\r\r",
    " x,y",
    " ",
    "1,2\n",
    "1\n,2",
    "1.,.5",
    ".,1",
    "1e,2",
    "1e999,2",
    "-1E-999,+2e+0",
    '" 1",2',
    ' "1" ,2',
    '""1"",2',
    '"",2',
    '",2',
    '"NA",NaN',
    "nan,1",
    "Infinity,1",
    "1f,2",
    "0x10,2",
    "\u0663,2",
    "1\t,2",
    "1,2,",
    ",",
    "1_0,2",
]


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of every source table, preserving its schema."""
    for name in catalog.SCHEMAS:
        pq.write_table(
            pq.read_table(catalog.table_path(source_dir, name)).slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Write each table as three files with NaNs, ties, skewed keys, degenerate columns and adversarial strings."""
    rng = random.Random(7)
    for name in catalog.SCHEMAS:
        source_table = pq.read_table(catalog.table_path(source_dir, name))
        rows = source_table.to_pylist()
        for row_index, row in enumerate(rows):
            _ROW_CORRUPTORS.get(name, lambda *_: None)(row, row_index, rng)
            for column, value in row.items():
                if isinstance(value, float) and rng.random() < 0.02:
                    row[column] = math.nan
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], source_table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target_dir)


_SKEWED_PARCEL_ID = -(2**62)


def _corrupt_parcel(row: dict, number: int, chance: random.Random) -> None:
    row.update(storytypeid=None, fullbathcnt=2.1, buildingqualitytypeid=0)
    if number == 0:
        row.update(
            parcelid=_SKEWED_PARCEL_ID, latitude=34e6, longitude=-118e6, fips=6059
        )
    if chance.random() < 0.33:
        row["regionidcity"] = 1
    if chance.random() < 0.55:
        row["landtaxvaluedollarcnt"] = None
    if chance.random() < 0.3:
        row["propertyzoningdesc"] = chance.choice(ADVERSARIAL_STRINGS)


def _corrupt_sale(row: dict, number: int, chance: random.Random) -> None:
    if chance.random() < 0.1:
        row["transactiondate"] = chance.choice(
            [None, datetime.date(2017, 1, 1), datetime.date(2017, 12, 31)]
        )
    if chance.random() < 0.1:
        row["logerror"] = chance.choice([None, 0.0, -0.0, 0.03125])
    if chance.random() < 0.33:
        row["parcelid"] = chance.choice([_SKEWED_PARCEL_ID] * 9 + [None])


def _corrupt_note(row: dict, number: int, chance: random.Random) -> None:
    row["special_note"] = chance.choice([None, *ADVERSARIAL_STRINGS])


def _corrupt_customer(row: dict, number: int, chance: random.Random) -> None:
    if number < 2:
        row["customer_id"] = (-(2**63), 2**63 - 1)[number]
    if chance.random() < 0.15:
        row["gender"] = chance.choice(["FEMALE", *ADVERSARIAL_STRINGS])
    for column in ("age", "annual_income", "spending_score"):
        if chance.random() < 0.1:
            row[column] = None


def _corrupt_flower(row: dict, number: int, chance: random.Random) -> None:
    row["sepal_length"] = None
    if chance.random() < 0.3:
        row["species"] = chance.choice(ADVERSARIAL_STRINGS)


def _corrupt_line(row: dict, number: int, chance: random.Random) -> None:
    if number < len(ADVERSARIAL_LINES):
        row["line_text"] = ADVERSARIAL_LINES[number]
    elif chance.random() < 0.33:
        row["line_text"] = "20,3"


_ROW_CORRUPTORS = {
    catalog.PROPERTIES: _corrupt_parcel,
    catalog.SALES: _corrupt_sale,
    catalog.SPECIAL_PARCELS: _corrupt_note,
    catalog.CUSTOMERS: _corrupt_customer,
    catalog.FLOWERS: _corrupt_flower,
    catalog.POINT_LINES: _corrupt_line,
}
