"""Structured Streaming jobs that incrementally update stored tables as records arrive.

Records can arrive months late and must not be dropped, so no job sets a watermark. State is therefore retained
indefinitely, in RocksDB or in a stored table, and each job keeps only the state it needs.
"""
