"""Batch jobs that write their results to storage. An interrupted job can be rerun and overwrites its output."""
