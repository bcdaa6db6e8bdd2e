"""Limit the size of Arrow batches transferred between Spark and Python workers."""

from pyspark.sql import DataFrame

from spendlens.session import with_settings


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Return the DataFrame in a separate session that caps Arrow batches at a few megabytes.

    The default batch is 10,000 documents, and both the JVM and Python retain buffers of that size
    for the lifetime of the executor.
    """
    return with_settings(docs, {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20})
