"""Source tables and their schemas. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.files import StoragePath

PROPERTIES = "properties_2017"
SALES = "predictions_2017"
SPECIAL_PARCELS = "unique_properties"
BUILDING_CODES = "building_codes"
CUSTOMERS = "mall_customers"
FLOWERS = "flowers"
POINT_LINES = "point_lines"
UNIT_COUNTS = "unit_counts"

SCHEMAS = {
    PROPERTIES: """
        parcelid bigint, id bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint,
        bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint, buildingqualitytypeid int,
        calculatedbathnbr double, calculatedfinishedsquarefeet double, finishedsquarefeet12 double,
        fips int, fullbathcnt double, heatingorsystemtypeid bigint, latitude double, longitude double,
        lotsizesquarefeet double, propertycountylandusecode string, propertylandusetypeid bigint,
        propertyzoningdesc string, regionidcity int, regionidzip int, storytypeid bigint,
        typeconstructiontypeid bigint, unitcnt int, yearbuilt int, structuretaxvaluedollarcnt double,
        taxvaluedollarcnt double, landtaxvaluedollarcnt double, taxamount double,
        censustractandblock bigint
    """,
    SALES: "parcelid bigint, logerror double, transactiondate date",
    SPECIAL_PARCELS: "parcelid bigint, special_note string",
    "airconditioningtype": "airconditioningtypeid bigint, airconditioningdesc string",
    "architecturalstyletype": "architecturalstyletypeid bigint, architecturalstyledesc string",
    "heatingorsystemtype": "heatingorsystemtypeid bigint, heatingorsystemdesc string",
    "propertylandusetype": "propertylandusetypeid bigint, propertylandusedesc string",
    "typeconstructiontype": "typeconstructiontypeid bigint, typeconstructiondesc string",
    BUILDING_CODES: "code_list string, typeid bigint, typedesc string",
    CUSTOMERS: "customer_id bigint, gender string, age int, annual_income int, spending_score int",
    FLOWERS: """
        row_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double,
        species string
    """,
    POINT_LINES: "line_no bigint, line_text string",
    UNIT_COUNTS: "parcelid bigint, counted_units int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that report on the schema itself."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a source table as a stream with its declared schema, picking up new files as they arrive."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], max_files_per_trigger
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    if StoragePath(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    # With the default maxFileAge, Spark would skip late files that are over a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path)
