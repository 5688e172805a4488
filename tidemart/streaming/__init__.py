"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a `StreamRunner`, starts a query and returns it. Late data
is never dropped, and results do not depend on micro-batch boundaries or restarts.
"""
