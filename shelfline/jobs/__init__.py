"""Batch jobs. Each takes a `Workspace`, writes its outputs there, and returns DataFrames reading them, by name."""
