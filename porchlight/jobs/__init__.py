"""Batch jobs: each reads its inputs, applies operators and commits the result to a store."""
