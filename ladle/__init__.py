"""ladle: Spark analytics for rated reviews and the recipes they describe.

Every operator is a plain function from DataFrames to a DataFrame. The heavy
work (scans, joins, aggregations, windows, sorts) is declared with the
DataFrame API so Catalyst and adaptive query execution plan it; only bounded
aggregates (a handful of scalars, at most a few thousand rows) ever reach the
Spark driver.

Modules:

- ``ladle.sources``: CSV, zipped CSV and Parquet readers, stored-table writers.
- ``ladle.operators``: cleaning, joins, aggregates, distributions, tests,
  clustering, ingredient and review-text operators.
- ``ladle.functions``: shared column expressions and distributed ordering
  helpers (prefix sums, exact quantiles, p-values).
- ``ladle.plans``: whole jobs that read a folder of tables and return a result.
- ``ladle.streaming``: Structured Streaming versions of the review jobs.
"""

__version__ = "0.1.0"
