"""Structured Streaming jobs over landed snapshot deliveries.

The stream is the manifest log: one small record per delivery, landed as files in
a folder. Each micro-batch handles the deliveries it received by reading only their
snapshots from the landed tables, and writes with replay-safe sinks, so a query can
be stopped at any point and restarted from its checkpoint without duplicates.
"""
