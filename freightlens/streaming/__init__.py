"""Streaming jobs that keep reports current as new rows arrive."""
