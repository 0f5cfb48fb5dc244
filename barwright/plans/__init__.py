"""Batch jobs that read their inputs, apply operators and write to a store.

Every job is safe to rerun after an interruption at any point.
"""
