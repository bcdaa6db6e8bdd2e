"""Fixtures for the corpus tests."""

import pytest

from spendlens.scaling.joins import MAX_BROADCAST_BYTES, ROWS_PER_SALT_BUCKET


@pytest.fixture
def without_broadcasts(configure):
    """Force small tables to use the same shuffle and salted joins as large tables."""
    configure(MAX_BROADCAST_BYTES[0], 0)
    configure(ROWS_PER_SALT_BUCKET[0], 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
