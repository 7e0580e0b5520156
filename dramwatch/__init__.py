"""dramwatch: memory-failure analytics for server fleets on Apache Spark.

The library turns raw machine logs (corrected-error addresses, machine-check
records, kernel lines, BMC event logs and telemetry) and repair tickets into
clean tables, point-in-time health features, failure labels, models and
alerts.  Everything is expressed with the DataFrame API so that Catalyst plans
the work and it runs unchanged from a laptop to a large cluster.

Sub-packages:

* ``sources``   -- declared schemas, raw readers, ingest/cleaning jobs, sinks
* ``functions`` -- column expressions (key clean-up, status decoding, parsing)
* ``operators`` -- reusable relational building blocks (range joins, gap
                   sessions, trailing windows, exact percentiles, top-k, ...)
* ``plans``     -- the analytics jobs themselves, one function per job
* ``streaming`` -- Structured Streaming versions of the ingest and alert jobs
"""

__all__ = ["session"]
