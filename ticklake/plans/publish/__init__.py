"""Jobs that replay stored ticks to a topic."""
