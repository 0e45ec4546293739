"""CSV interchange with other tools: read and write files with headers, and parse possibly malformed raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.sql import (
    all_of,
    to_column_map,
    is_in,
    literal,
    aliased_columns,
    quote,
    quote_all,
)
from tablewright.operators.columns import nan_to_null, rename_columns, set_row_key

# Quotes are escaped by doubling, as in RFC 4180, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Missing-value markers and the accepted number format for parsing raw lines.
MISSING_MARKERS = ("", "NA", "NaN")
NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def export_csv(df: DataFrame, folder: str, row_key: str) -> None:
    """Write CSV files to a new directory, with headers and the row key first. Missing values become empty fields."""
    set_row_key(nan_to_null(df), row_key).write.options(**CSV_OPTIONS).csv(folder)


def scan_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    keyed: bool = False,
    text_columns: Sequence[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files with headers, inferring the schema from all rows.

    Integers are always widened to ``bigint``, so the schema stays stable when larger values arrive.

    Args:
        names: new names for all columns, by position.
        keyed: whether the first column is the row key.
        text_columns: columns to read as strings even if every value looks numeric.
        multi_line: whether quoted values may contain line breaks, in which case each file must be read by a
            single task. By default this is detected by a parallel scan for lines with unbalanced quotes.
    """
    if multi_line is None:
        multi_line = (
            not spark.read.text(path)
            .filter("""regexp_count(value, '"') % 2 = 1""")
            .isEmpty()
        )
    options = {**CSV_OPTIONS, "multiLine": multi_line}
    inferred_df = spark.read.options(**options, inferSchema="true").csv(path)
    if names is not None:
        inferred_df = rename_columns(inferred_df, names)

    def resolve_type(field: StructField) -> DataType:
        if field.name in text_columns:
            return StringType()
        return LongType() if isinstance(field.dataType, IntegerType) else field.dataType

    schema = StructType(
        [StructField(field.name, resolve_type(field)) for field in inferred_df.schema]
    )
    df = spark.read.options(**options).schema(schema).csv(path)
    return set_row_key(df, df.columns[0]) if keyed else df


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory in parallel, one ``value`` per line. Only LF is treated as a line separator."""
    return spark.read.text(path, lineSep="\n")


def parse_number_lines(
    lines_df: DataFrame, text_column: str, columns: Sequence[str]
) -> DataFrame:
    """Parse raw CSV lines into one double per column without failing on malformed lines.

    Blank lines and header lines are skipped. Every other row keeps its remaining input columns for
    traceability and gets a ``status``: ``ok``, ``incomplete`` if a number is missing, or
    ``malformed`` if the field count is wrong or a field is not a finite number.

    Spark's built-in CSV parser is not used because it accepts ``12.5d`` and ``Inf`` as numbers.
    """
    raw_line = quote(text_column)
    passthrough_columns = quote_all(
        name for name in lines_df.columns if name != text_column
    )
    indices = range(len(columns))
    line_without_cr = f"if(endswith({raw_line}, chr(13)), left({raw_line}, length({raw_line}) - 1), {raw_line})"
    parsed_df = (
        lines_df.selectExpr(*passthrough_columns, f"{line_without_cr} AS _line")
        .filter(f"NOT {is_in('_line', ['', ','.join(columns)])}")
        .selectExpr(
            *passthrough_columns, f"split(_line, ',', {len(columns) + 1}) AS _fields"
        )
        .withColumns(
            to_column_map(
                {f"_text{i}": _unquote(f"trim(get(_fields, {i}))") for i in indices}
            )
        )
        .withColumns(
            to_column_map(
                {f"_number{i}": _parse_finite_number(f"_text{i}") for i in indices}
            )
        )
    )
    field_checks = [
        f"_number{i} IS NOT NULL OR {is_in(f'_text{i}', MISSING_MARKERS)}"
        for i in indices
    ]
    is_well_formed = all_of([f"size(_fields) = {len(columns)}", *field_checks])
    is_complete = all_of(f"_number{i} IS NOT NULL" for i in indices)
    return parsed_df.selectExpr("*", f"{is_well_formed} AS _well_formed").select(
        *passthrough_columns,
        *aliased_columns(
            **{
                name: f"if(_well_formed, _number{i}, NULL)"
                for i, name in enumerate(columns)
            }
        ),
        *aliased_columns(
            status=f"CASE WHEN NOT _well_formed THEN 'malformed' WHEN {is_complete} THEN 'ok' ELSE 'incomplete' END"
        ),
    )


def _unquote(field: str) -> str:
    return f"""if({field} LIKE '"%"', substring({field}, 2, length({field}) - 2), {field})"""


def _parse_finite_number(text: str) -> str:
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE {literal(NUMBER_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"
