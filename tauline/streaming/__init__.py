"""Structured Streaming jobs that incrementally update results as files arrive.

No job sets a watermark, so late data updates the result instead of being dropped. The trade-off is
that state grows with the number of keys, which is why it is stored in RocksDB rather than on the heap.
"""
