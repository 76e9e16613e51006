"""Structured Streaming jobs that keep stored tables up to date as exports and feeds arrive.

Changes can arrive days late, duplicated or out of order, and none may be dropped, so no job sets a
watermark. Job state is persisted in Parquet (``lakemart.sources.state``) instead of an
unbounded state store. Every batch can be replayed, which makes a job's result independent of
arrival order, batch boundaries and restarts.
"""
