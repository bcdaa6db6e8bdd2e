"""Check that every configured environment has its copy of an account table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from spendlens.functions.measures import dollars
from spendlens.sources.environments import Environments


def compare_environments(
    spark: SparkSession, environments: Environments, base_name: str
) -> DataFrame:
    """Return each environment's totals by institution, read both by ``name`` and through ``sql``."""
    readers = {"name": environments.read, "sql": environments.query}
    env_dfs = (
        read(spark, base_name, env).select(
            lit(env).alias("env"),
            lit(access_method).alias("access"),
            "institution_code",
            "customer",
            "amount",
        )
        for env in environments.namespaces
        for access_method, read in readers.items()
    )
    return (
        reduce(DataFrame.union, env_dfs)
        .groupBy("env", "access", "institution_code")
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer").alias("customers"),
            dollars().alias("dollars"),
        )
    )
