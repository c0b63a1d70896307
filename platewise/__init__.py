"""platewise: a food-delivery warehouse built as Spark DataFrame jobs.

Layers:

* ``sources``    read raw inputs (document exports, outbox, feeds) with declared schemas.
* ``functions``  column expressions: JSON payload parsing, strict time parsing, exact money.
* ``operators``  reusable DataFrame operators: latest/first row per key, upserts,
                 window replacement, surrogate ids, version history, row checks, paging.
* ``plans``      the warehouse jobs: staging loads, dimensions, facts, marts, reports.
* ``streaming``  Structured Streaming versions of the incremental loads.
* ``jobs``       one function per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
