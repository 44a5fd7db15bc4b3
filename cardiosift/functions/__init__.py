"""Row-level expressions, built as Spark SQL strings.

Most are repeated for every feature. A SQL string takes one JVM call, whereas the equivalent
tree of `Column` operators takes dozens; Catalyst compiles both to the same code.
"""
