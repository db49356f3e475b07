"""Batch jobs that read inputs or stored tables, compose operators, and write the results."""
