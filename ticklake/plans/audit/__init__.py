"""Data quality reports for the topic, its payloads and the lake layers."""
