"""Continuous versions of the dataflow and audit jobs over landing folders."""
