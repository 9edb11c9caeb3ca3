"""Structured Streaming jobs that incrementally update tables as new files arrive.

Corrections can arrive arbitrarily late, so no watermark could bound Spark's state store: it would grow to hold the
full history. State is therefore kept in plain tables that batch jobs can also read. Each micro-batch appends its input
rows and the derived rows for the affected keys, and the latest row per key wins. Logs are written by batch id. As a
result, the current rows are unaffected by batch boundaries, duplicate rows or a batch replayed after a restart.
"""
