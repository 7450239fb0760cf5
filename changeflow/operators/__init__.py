"""Reusable DataFrame operators: transformations, de-duplication, windows, sequences, top-k, replicas."""
