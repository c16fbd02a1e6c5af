"""Batch jobs that write and maintain tables."""
