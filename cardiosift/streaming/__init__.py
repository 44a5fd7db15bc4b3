"""Streaming jobs that read from a landing zone. Each resumes from a checkpoint under its output directory."""
