"""Continuous jobs over change streams and the sinks they write to."""
