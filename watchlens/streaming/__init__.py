"""Structured Streaming jobs over a landing folder of export files."""
