"""Streaming loads of the sales fact."""
