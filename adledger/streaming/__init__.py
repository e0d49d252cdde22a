"""Structured Streaming jobs over the raw event stream and insight records."""
