"""Structured Streaming versions of the load jobs, which process files as they arrive in the input tables.

Rows can arrive weeks late and be redelivered even later. None may be dropped, so no query sets a
watermark. State therefore grows with the number of keys, and is stored in RocksDB rather than on the heap.
"""
