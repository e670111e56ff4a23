"""Entity risk scoring on Spark.

Turns a company table and its child event tables (annual reports, tax records,
registry changes, news, other counts) into per-company features, category
encodings, reproducible folds, boosted-tree scores, ensembles and blends.

Layout:

- ``sources``   typed reads of the company tables, stored row order, sinks
- ``functions`` column expressions (dates, text, row arithmetic)
- ``operators`` DataFrame -> DataFrame building blocks (aggregates, encoders,
                global rank, folds, metrics, score tables)
- ``plans``     the jobs that compose operators into feature tables and reports
- ``ml``        MLlib training, cross-validation, ensembles, text vectors
- ``streaming`` Structured Streaming versions of the per-company feature jobs
"""

__version__ = "0.1.0"
