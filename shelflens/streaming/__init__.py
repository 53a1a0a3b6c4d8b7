"""Structured Streaming jobs that incrementally update stored tables.

Each module provides ``start``, which takes streams and a directory for tables and checkpoints; ``read``, which
returns the stored result; and a function named after the job that replays the stored feeds through it.

Rows may be duplicated or arrive arbitrarily late and must still be counted exactly once. The jobs therefore use
no watermarks, and keep narrow state rows in RocksDB, where state size is not limited by executor memory.
"""
