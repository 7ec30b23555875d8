"""starmart: turn raw JSON activity logs and catalog files into a star schema with Spark.

The package is organised by role:

* ``sources``   - readers that stage raw JSON text into typed tables, with quarantine of bad input.
* ``functions`` - column expressions (typed JSON conversion, epoch and calendar arithmetic).
* ``operators`` - reusable DataFrame operators (dense surrogate keys, constraint checks,
  dimensional modelling, top-N, rollups, sessions, graph ranking, approximate aggregates).
* ``plans``     - the music star-schema jobs composed from the operators; each public job takes
  ``(spark, source_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the staging, fact and windowed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
