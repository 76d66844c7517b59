"""libris: ratings analytics and neighbourhood recommendation on Spark.

The package turns raw catalogue, reader and rating tables into cleaned
tables, a sparse reader-by-book rating matrix, cosine similarities,
top-N recommendations, evaluation figures, reader segments and KPI
tables. Every function takes and returns Spark DataFrames; nothing is
collected to the driver except scalars and size-bounded model factors.

Subpackages:

* ``sources``    -- table readers, legacy export decoding, CSV output
* ``functions``  -- column expressions (number parsing, ranking keys)
* ``operators``  -- cleaning, profiling, matrix, similarity,
  recommendation, evaluation, segmentation, approximate estimators
* ``plans``      -- end-to-end jobs (batch run, report, request serving)
* ``streaming``  -- incremental ingest and idempotent upserts
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
