"""Structured Streaming jobs over the observation, request and report feeds.

Every job keeps its progress in a checkpoint folder, so it can be stopped
after any committed micro-batch and restarted without losing or repeating
rows; each batch's writes are idempotent under its batch id.
"""
