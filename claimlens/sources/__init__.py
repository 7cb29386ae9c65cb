"""Readers for the claims feed and the five dimension files."""

from claimlens.sources.files import Sources, read_source, read_sources

__all__ = ["Sources", "read_source", "read_sources"]
