"""Tables maintained by streaming jobs."""
