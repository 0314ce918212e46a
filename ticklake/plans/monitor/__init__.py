"""Jobs for the feed monitoring dashboard."""
