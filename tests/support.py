"""Helpers for building small test tables and comparing results against DuckDB."""

import datetime as dt
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Defaults for a typical synthetic purchase; tests override only the fields that differ.
_COLUMN_DEFAULTS = {
    "unique_mem_id": "m1",
    "customer": "c1",
    "cobrand_id": 1,
    "institution_code": "2",
    "ir_date": "2023-03-01",
    "type": "debit",
    "amount": 10,
    "description": "ACME",
    "loaded_at": "2023-03-02",
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an input table. The first column defaults to the 1-based row number."""
    dtypes = dict(column.split(" ") for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in dtypes.items()}
    )
    filled_rows = (
        {**_COLUMN_DEFAULTS, schema.names[0]: n, **row}
        for n, row in enumerate(rows, start=1)
    )
    typed_rows = [
        {c: _cast_value(row.get(c), dtype) for c, dtype in dtypes.items()}
        for row in filled_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def frame(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    records = [
        tuple(row.values()) for row in make_arrow_table(table_name, rows).to_pylist()
    ]
    return spark.createDataFrame(records, SCHEMAS[table_name])


def make_panel_df(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    return frame(spark, "panel_txns", rows)


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table_name} AS FROM '{source}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list[Any]:
    return [row[0] for row in collect_sorted_rows(df, column)]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = query_duckdb(data_dir, sql)
    actual = collect_sorted_rows(df)
    assert df.columns == columns
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, sorted(expected, key=_sort_key)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[Any]:
    """Run ``action`` and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def _cast_value(value: Any, dtype: str) -> Any:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return day(value) if dtype == "date" else dt.datetime.fromisoformat(value)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
