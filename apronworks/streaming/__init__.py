"""Structured Streaming jobs that update tables incrementally as files arrive.

No stream uses a watermark, so late readings are always counted and duplicates are detected regardless
of delay. The trade-off is unbounded state, which is therefore stored on disk in RocksDB. Results are
independent of batching, arrival order and restarts.
"""
