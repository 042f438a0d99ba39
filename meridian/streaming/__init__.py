"""Structured Streaming jobs over a message topic.

Every consumer runs one ``StreamingQuery`` with its own checkpoint, so
consumers are independent (each sees every message) and each resumes from
its saved position after a restart. Micro-batch output goes through
:mod:`meridian.sources.batch_log`, which makes replayed batches harmless.
"""
