"""Batch jobs that modify a warehouse: dimension loads, the activity report and maintenance."""
