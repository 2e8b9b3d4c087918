"""Batch jobs that read from the given input paths and write to a new output directory."""
