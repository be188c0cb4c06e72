"""Batch jobs that rebuild, repair, compact and prune the stored tables."""
