"""Process analyst requests for customer transaction histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendlens.operators.history import validate_requests, get_requested_transactions
from spendlens.sources.workspace import Workspace

REJECTED_REQUESTS_TABLE = "rejected_requests"


def run_requests(
    accounts: DataFrame, requests: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return transactions for valid requests; save the rest with a reason to ``rejected_requests``."""
    validated = validate_requests(requests)
    rejected = validated.where(col("reason").isNotNull()).select(
        *requests.columns, "reason"
    )
    workspace.overwrite(REJECTED_REQUESTS_TABLE, rejected)
    return get_requested_transactions(accounts, validated)
