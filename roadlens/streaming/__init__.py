"""Structured Streaming jobs over the mixed record feed."""
