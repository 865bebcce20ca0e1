"""Plain SQL statements of the jobs, for comparison in tests."""
