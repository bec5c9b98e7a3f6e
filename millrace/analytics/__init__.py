"""Analytical queries over the warehouse tables. Each function takes and returns DataFrames."""
