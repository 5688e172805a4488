"""Batch jobs: each reads from sources, applies operators and writes its result."""
