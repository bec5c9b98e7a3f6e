"""Quarantine the corrupt input lines that loads discard, for repair and redelivery."""

from pyspark.sql import DataFrame

from millrace.audits.drops import QUARANTINE_SCHEMA, find_corrupt_lines
from millrace.sources.drops import COUNTRY_FEED, USER_FEED
from millrace.sources.tables import Table
from millrace.warehouse import Warehouse


def quarantine_lines(
    warehouse: Warehouse, user_lines: DataFrame, country_lines: DataFrame
) -> Table:
    """Write the corrupt user and country lines as a new version of the quarantine table."""
    corrupt_users = find_corrupt_lines(USER_FEED, user_lines)
    corrupt_countries = find_corrupt_lines(COUNTRY_FEED, country_lines)
    quarantine = warehouse.table("quarantine", QUARANTINE_SCHEMA, "source")
    quarantine.replace(
        corrupt_users.union(corrupt_countries).hint("rebalance", "source")
    )
    return quarantine
