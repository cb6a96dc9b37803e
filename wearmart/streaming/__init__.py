"""Structured Streaming jobs.

Each job returns a configured ``DataStreamWriter``; the caller sets the trigger and starts it.
All jobs resume from their checkpoint and handle replayed micro-batches idempotently.
"""
