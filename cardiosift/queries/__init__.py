"""Named queries over a data directory. Each is a function that takes `(spark, data_dir)` and returns a DataFrame.

A data directory contains the Parquet tables `exams`, `workbooks`, `intake_forms`, `holdout_scores`,
`model_bundles` and `feature_dictionary`. Queries that run a job publish to a scratch directory; to keep
the output, call the job in `cardiosift.plans` or `cardiosift.streaming` with your own output directory.

Where a query can be expressed in SQL, the sibling module `<topic>_sql` provides a DuckDB reference
implementation, and the tests compare the two results.
"""
