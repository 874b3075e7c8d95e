"""Batch jobs that write tables: exports, store maintenance and end-to-end pipelines."""
