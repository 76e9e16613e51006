"""Batch jobs over the change data capture (CDC) feeds, which record changes made after the dump."""
