"""Reports and exports: several datasets in one folder, with a manifest that is committed last.

Each run first marks the manifest incomplete, so a folder partially overwritten by an interrupted
run is never mistaken for a complete report.
"""

import re
import zlib
from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spendlens.functions.sql_text import quote_text, switch
from spendlens.scaling.concurrency import run_concurrently
from spendlens.sources import files
from spendlens.sources.workspace import checked_name

MANIFEST_FILENAME = "manifest.json"

# Use spreadsheet-compatible quoting and preserve whitespace and line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are null. An unused null sentinel keeps quoted ones as empty strings.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {
    "multiLine": True,
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}


def write_report(
    spark: SparkSession,
    folder: str,
    datasets: Mapping[str, DataFrame],
    metadata: Mapping[str, Any],
    file_format: str = "parquet",
) -> dict[str, Any]:
    """Write each dataset under its name, preserving row order, and return the manifest."""
    folder = files.qualify_path(spark, folder)
    entries = {
        name: {
            "location": f"{folder}/{checked_name(name)}",
            "schema": df.schema.toDDL(),
        }
        for name, df in datasets.items()
    }
    _prepare_output_folder(spark, folder, map(checked_name, datasets))
    options = _CSV_OPTIONS if file_format == "csv" else {}
    run_concurrently(
        spark,
        (
            partial(
                df.write.save,
                entries[key]["location"],
                file_format,
                "overwrite",
                **options,
            )
            for key, df in datasets.items()
        ),
    )
    return _commit_manifest(
        spark, folder, {**metadata, "format": file_format, "datasets": entries}
    )


def read_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the datasets of a complete report, keyed by name."""
    manifest = read_manifest(spark, folder)
    options = _CSV_READ_OPTIONS if manifest["format"] == "csv" else {}
    return {
        name: spark.read.load(
            entry["location"], manifest["format"], entry["schema"], **options
        )
        for name, entry in manifest["datasets"].items()
    }


def write_csv_export(
    folder: str, df: DataFrame, key_col: str, metadata: Mapping[str, Mapping[str, Any]]
) -> dict[str, Any]:
    """Write one CSV partition for each key in ``metadata`` and return the manifest.

    Every row's key must be in ``metadata``. A key with no rows gets a header-only file.
    """
    spark = df.sparkSession
    folder = files.qualify_path(spark, folder)
    sheet_names = {key: _safe_folder_name(key) for key in metadata}
    sheet_sql = switch(
        key_col,
        {key: quote_text(name) for key, name in sheet_names.items()} or {"": "''"},
    )
    _prepare_output_folder(spark, folder, ["sheets"])
    writer = df.withColumn("sheet", expr(sheet_sql)).hint("rebalance", "sheet").write
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="static").partitionBy(
        "sheet"
    ).format("csv").save(f"{folder}/sheets", mode="overwrite")
    written_names = set(files.list_names(spark, f"{folder}/sheets"))
    entries = []
    for key, name in sheet_names.items():
        location = f"{folder}/sheets/sheet={name}"
        if f"sheet={name}" not in written_names:
            files.write_text(
                spark, f"{location}/empty.csv", ",".join(df.columns) + "\n"
            )
        entries.append({key_col: key, "location": location, **metadata[key]})
    return _commit_manifest(
        spark, folder, {"schema": df.schema.toDDL(), "sheets": entries}
    )


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records of a complete export using the schema in its manifest."""
    schema = read_manifest(spark, folder)["schema"]
    reader = spark.read.options(**_CSV_READ_OPTIONS, recursiveFileLookup=True)
    return reader.load(f"{folder}/sheets", "csv", schema)


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read a folder's manifest, raising ``LookupError`` if it is missing or marked incomplete."""
    path = f"{folder}/{MANIFEST_FILENAME}"
    manifest = files.read_json(spark, path) if files.exists(spark, path) else {}
    if not manifest.get("complete"):
        raise LookupError(f"there is no complete report in {folder}")
    return manifest


def _prepare_output_folder(
    spark: SparkSession, folder: str, subfolders: Iterable[str]
) -> None:
    """Mark the report incomplete, or raise if any of the subfolders exist without a manifest."""
    existing = files.list_names(spark, folder)
    if MANIFEST_FILENAME not in existing and (
        conflicts := sorted(set(subfolders) & set(existing))
    ):
        raise FileExistsError(
            f"{folder} already holds {', '.join(conflicts)}, but no report"
        )
    files.write_json(spark, f"{folder}/{MANIFEST_FILENAME}", {"complete": False})


def _commit_manifest(
    spark: SparkSession, folder: str, contents: Mapping[str, Any]
) -> dict[str, Any]:
    manifest = {**contents, "location": folder, "complete": True}
    files.write_json(spark, f"{folder}/{MANIFEST_FILENAME}", manifest)
    return manifest


def _safe_folder_name(key: str) -> str:
    """Return the key if it is a safe folder name, otherwise a sanitised name with a checksum."""
    safe_name = re.sub("[^A-Za-z0-9_]", "_", key)[:100]
    return (
        key
        if key and safe_name == key
        else f"{safe_name}-{zlib.crc32(key.encode()):08x}"
    )
