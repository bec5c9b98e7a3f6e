"""Read-only checks of the raw inputs and the stored tables, to run before and after the jobs."""
