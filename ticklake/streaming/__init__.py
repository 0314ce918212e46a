"""Structured Streaming jobs. Each can be safely restarted after being stopped or killed at any point."""
