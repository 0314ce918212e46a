"""Sources and sinks: topics, input datasets, stored tables and scratch space."""
