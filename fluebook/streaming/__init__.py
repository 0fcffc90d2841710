"""Structured Streaming jobs that consume the two change feeds.

Filings can arrive weeks late and none may be dropped, so no job sets a watermark. State therefore
grows without bound; on a cluster, use the RocksDB state store.
"""
