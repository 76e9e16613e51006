"""Batch jobs that load raw exports into the lake and the serving store, and build the reports."""
