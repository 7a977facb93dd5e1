"""Fixtures that make small tables exercise the same code paths as large ones."""

import pytest


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that every shuffle keeps all its partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
