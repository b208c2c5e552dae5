"""Structured Streaming jobs that keep reports current as job log files land."""
