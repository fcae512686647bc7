"""Batch jobs that load and maintain a persisted warehouse."""
