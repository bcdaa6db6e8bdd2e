"""Tables whose namespace and name depend on the environment a job runs in."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.workspace import checked_name


@dataclass(frozen=True)
class Environments:
    """Maps each environment to its namespace, where table ``t`` is named ``t_<environment>``."""

    namespaces: Mapping[str, str]

    @classmethod
    def from_json(cls, text: str, *key_path: str) -> "Environments":
        """Parse the mapping nested under ``key_path`` in a JSON configuration."""
        namespaces = json.loads(text)
        for key in key_path:
            namespaces = namespaces.get(key) if isinstance(namespaces, dict) else None
        if not isinstance(namespaces, dict):
            raise ValueError("the configuration must map environments to namespaces")
        return cls(namespaces)

    def table_name(self, base_name: str, env: str) -> str:
        """Return the fully qualified table name, or raise ``ValueError`` if ``env`` is unknown."""
        if env not in self.namespaces:
            known_envs = ", ".join(sorted(self.namespaces))
            raise ValueError(
                f"unknown environment {env!r}; expected one of {known_envs}"
            )
        parts = [*self.namespaces[env].split("."), f"{base_name}_{env}"]
        return ".".join(f"`{checked_name(part)}`" for part in parts)

    def read(self, spark: SparkSession, base_name: str, env: str) -> DataFrame:
        """Read the environment's table with ``spark.table``."""
        return spark.table(self.table_name(base_name, env))

    def query(self, spark: SparkSession, base_name: str, env: str) -> DataFrame:
        """Read the environment's table with a parameterised SQL query."""
        name = self.table_name(base_name, env)
        return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})
