"""Structured Streaming jobs over extract files arriving one by one in a landing folder."""
