"""Market analytics over typed ticks."""
