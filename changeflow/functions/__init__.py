"""Column-level functions: decoding change-event envelopes, JSON scalars and times, encoding envelopes."""
