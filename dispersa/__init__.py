"""dispersa: word and class frequency analytics and diverse subset selection on Spark.

Every public function takes and returns Spark DataFrames, so the work runs as
ordinary Spark jobs (scans, aggregates, joins, windows) and scales with the
cluster.  Modules:

* ``dispersa.sources``    parse raw tables (text lines, label lines, point lines,
  pickups, feature vectors) into typed DataFrames with validation.
* ``dispersa.functions``  column expressions: tokenizing, squared distances,
  number parsing, UTF-16 lengths.
* ``dispersa.operators``  word counts, class counts, distances, diameters,
  farthest-first centers, coresets, greedy diversity, sketches.
* ``dispersa.plans``      end-to-end jobs, idempotent ingestion and upserts, and
  the named query catalog.
* ``dispersa.streaming``  Structured Streaming versions of the counting,
  upsert and center-maintenance jobs.
"""

__version__ = "0.1.0"
