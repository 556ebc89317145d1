"""Readers for the filter inputs and partitioned writers for its outputs."""
