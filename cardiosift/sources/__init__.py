"""I/O for input tables, workbooks, saved models, scratch storage and published results."""
