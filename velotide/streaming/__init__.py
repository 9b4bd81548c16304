"""Structured Streaming versions of the ingest and count jobs.

Every stream checkpoints its progress, so a stopped job restarts where it left off,
and every sink is idempotent per micro-batch, so a replayed batch adds nothing.
"""
