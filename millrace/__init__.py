"""Spark batch loading, streaming and reporting for a warehouse of users, countries and events."""
