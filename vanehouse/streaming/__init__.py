"""Structured Streaming versions of the jobs.

No job sets a watermark, so late revisions and readings are never dropped. Writes are idempotent, so
reprocessing a micro-batch after a restart has no effect.
"""
