"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the data that has arrived since its checkpoint, then stops. Rows may be
duplicated, out of order or days late, beyond what a watermark can handle. The jobs therefore keep
state in RocksDB or stored tables, and merge each batch idempotently so it is safe to replay after
a crash.
"""
