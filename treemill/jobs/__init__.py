"""Batch jobs: each reads its input, writes its output and returns a report."""
