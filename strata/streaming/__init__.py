"""Structured Streaming jobs over the extract tables read as append-only streams."""
