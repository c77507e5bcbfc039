"""martkit: Spark jobs that build and refresh project-delivery and service reporting tables.

The library is a set of ``DataFrame -> DataFrame`` transforms and ``Column -> Column``
expressions, grouped as:

* ``functions``  column expressions (money parsing, milestone labels, fingerprints, number coercion, JSON)
* ``operators``  reusable table operators (type-2 history, change capture, latest-per-key, paging, lookups)
* ``sources``    readers and writers (tables, stored API responses, workbook rows)
* ``plans``      the end-to-end jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
