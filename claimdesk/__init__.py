"""claimdesk: Spark jobs for a lost-and-found desk for identity cards.

Staff register found cards, students claim them, and staff approve, reject or
hand them over.  The package turns that desk's data work into DataFrame jobs:
reports, listings and search, validation and audits, batch table changes, a
claim lifecycle over a command log (batch or stream), exports and ingestion.

Layout:

* ``sources``   -- typed reading of the snapshot and request tables, sinks,
                   JSON ingestion, file listings, JDBC transfer.
* ``functions`` -- shared column expressions (case/accent-insensitive text,
                   search patterns, time windows, validation rules).
* ``operators`` -- DataFrame-to-DataFrame operators, grouped by topic.
* ``plans``     -- ready-made jobs ``(spark, tables_dir) -> DataFrame`` that
                   read a folder of tables and run one operator with its
                   default parameters.
* ``streaming`` -- Structured Streaming versions of the request-rate and
                   lifecycle jobs.
"""

__all__ = ["session"]
