"""Expose each job as a plan: a function of ``(spark, export_dir)`` that returns the job's result.

A plan reads an export (see ``millrace.sources.export``). For jobs that write, the plan restores the
inputs into a new scratch directory, runs the job there and returns the written output.
"""
