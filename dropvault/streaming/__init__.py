"""Continuous loading with Structured Streaming into the same tables that the batch jobs maintain.

On restart, Spark replays the micro-batch that was running when the stream stopped. Every sink here is idempotent,
so a restart causes no data loss or duplicates. Old keys may reappear at any time, so there are no watermarks,
and per-key state is stored in tables rather than in executor state stores.
"""
