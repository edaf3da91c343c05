"""Streaming jobs whose results do not depend on micro-batch boundaries, arrival order or restarts.

None of them uses a watermark, because late data must be counted and duplicates detected regardless
of the delay. Their state therefore grows with the number of distinct IDs, and is stored on disk in
RocksDB, partitioned by ID.
"""
