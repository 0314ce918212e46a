"""Streaming ingestion of raw messages into the lake layers."""
