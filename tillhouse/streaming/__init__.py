"""Structured Streaming jobs that keep tables up to date as files arrive.

Records can arrive months late and corrections can affect any date, so no event-time watermark would be both safe and
useful. Jobs that merge records therefore persist their state in tables, which other consumers can also query. Each
micro-batch looks up its own keys and writes only changed rows, and the final tables are the same regardless of batch
boundaries, arrival order or restarts.
"""
