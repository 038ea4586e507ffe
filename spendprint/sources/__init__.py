"""Readers and writers for tables shared across jobs."""
