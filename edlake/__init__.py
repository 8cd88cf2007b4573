"""edlake: emergency-department encounter analytics on Spark.

The package turns raw intake exports into a cleaned (silver) encounter table,
builds a star schema with daily and per-department KPI tables, answers
reporting and profiling questions, and trains, evaluates and applies an
admission classifier. Every step is a DataFrame, Spark SQL or MLlib job.

Subpackages:

* ``functions`` - column expressions (NA tokens, trimming, lenient parsing).
* ``sources``   - readers and writers (intake manifest, intake rows, CSV
  exports, scoring requests, Parquet sinks).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning,
  warehouse, reports, profiling, features, evaluation, models, requests).
* ``plans``     - whole jobs wired from operators, including the
  incremental loaders and the catalog of named queries.
* ``streaming`` - Structured Streaming versions of the intake and scoring
  jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
