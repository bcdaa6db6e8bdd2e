"""Locate and read the corpus tables in a data directory.

``documents`` has ``doc_id``, ``text`` and any extra columns. ``labels`` has a ``toxic`` flag for a
subset of the ids, and ``benchmark`` has the ``item_id`` and ``text`` of test items.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that extra corpus columns are preserved."""
    return spark.read.parquet(table_path(data_dir, name))
