"""Structured Streaming jobs over the live play feed and the box-score fetch log."""
