"""Declared schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from spendlens.scaling.partitions import ensure_min_partitions

_TAGGED_SCHEMA = (
    "txn_id bigint, merchant string, secondary_merchant string, ir_date date,"
    " amount decimal(18,2), loaded_at timestamp_ntz"
)

SCHEMAS = {
    "panel_txns": (
        "txn_id bigint, unique_mem_id string, cobrand_id bigint, institution_code string,"
        " ir_date date, type string, amount decimal(18,2), description string,"
        " primary_merchant_name string, loaded_at timestamp_ntz"
    ),
    "account_txns": (
        "txn_id bigint, customer string, institution_code string, ir_date date,"
        " amount decimal(18,2), description string, filter_group string"
    ),
    "corp_tagged": _TAGGED_SCHEMA,
    "restaurant_tagged": _TAGGED_SCHEMA,
    "history_requests": "request_id bigint, customer string, since_text string, before_text string",
    "description_reviews": (
        "review_id bigint, filter_id string, description string, belongs boolean"
    ),
    "tag_filters": (
        "filter_id string, merchant string, wide_pattern string,"
        " old_includes array<string>, old_excludes array<string>, old_max_amount decimal(18,2),"
        " new_includes array<string>, new_excludes array<string>, new_max_amount decimal(18,2)"
    ),
    "sql_conditions": "condition_id bigint, filter_id string, condition_text string",
    "dropoff_studies": (
        "study_id bigint, merchant string, filter_id string, good_start date, good_end date,"
        " bad_start date, bad_end date, min_txns int, institution_codes array<string>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def catalog_name(data_dir: str, name: str) -> str | None:
    """Return the qualified table name if ``data_dir`` is ``catalog:<namespace>``, else None."""
    scheme, _, namespace = str(data_dir).partition(":")
    return f"{namespace}.{name}" if scheme == "catalog" and namespace else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, if any, to skip inference from Parquet footers."""
    if name not in SCHEMAS:
        return read_with_stored_schema(spark, data_dir, name)
    if catalog_table := catalog_name(data_dir, name):
        return spark.table(catalog_table).select(
            *StructType.fromDDL(SCHEMAS[name]).names
        )
    path = table_path(data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema so that the schema can be validated."""
    catalog_table = catalog_name(data_dir, name)
    return (
        spark.table(catalog_table)
        if catalog_table
        else spark.read.parquet(table_path(data_dir, name))
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a path-based table's files, with columns ``file``, ``bytes`` and ``modified``."""
    files_df = spark.read.load(table_path(data_dir, name), "binaryFile")
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return files_df.select(*metadata_cols).toDF("file", "bytes", "modified")


def table_version(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Hash a table's file metadata for change detection. Return None for catalog tables."""
    if catalog_name(data_dir, name):
        return None
    return (
        list_table_files(spark, data_dir, name).agg(bit_xor(xxhash64("*"))).first()[0]
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for expensive per-row work to use every core."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise ``ValueError`` listing each column of ``schema`` that is missing or the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = []
    for field in StructType.fromDDL(schema):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected:
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise ValueError("unexpected schema: " + "; ".join(errors))
