"""Incremental loads that merge a delivery into stored tables instead of running a full refresh.

Each merge rewrites only the affected partitions and publishes once, at the end. An interrupted merge leaves
the previous table version readable, and merges are idempotent.
"""
