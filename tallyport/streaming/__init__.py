"""Structured Streaming jobs that keep stored tables up to date between monthly audits.

None uses a watermark: customs documents can arrive months late, and late data must still count.
State therefore grows with the number of keys and is kept in the RocksDB state store.
"""
