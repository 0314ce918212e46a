"""Models of the feed and the market, fitted with Spark aggregates."""
