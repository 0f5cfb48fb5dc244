"""Structured Streaming jobs that incrementally update a store's tables.

Corrections can arrive years late and duplicates at any time, so no watermark could safely evict
streaming state. The queries are therefore stateless and persist what they need in date-partitioned
tables. Each micro-batch reads only the affected dates and writes only the affected keys. Every step
is idempotent, so results don't depend on batch boundaries, batch order, replays or restarts.
"""
