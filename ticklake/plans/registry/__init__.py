"""Jobs for message validation and schema tracking."""
