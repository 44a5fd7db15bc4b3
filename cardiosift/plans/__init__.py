"""Batch jobs. Each takes its input and an output directory, and publishes its tables there as a single snapshot."""
