"""Structured Streaming jobs that keep stored tables up to date.

None of them uses a watermark. Clinical records can arrive months or years late and must still be processed, so
state never expires. Running aggregates are kept on disk in RocksDB; streams that can look up all they need in their
output table are stateless. Results do not depend on batch size, arrival order or restarts.
"""
