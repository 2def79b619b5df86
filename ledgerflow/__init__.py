"""ledgerflow: declarative batch dataflows and data audits on Apache Spark.

* ``ledgerflow.plans.dataflow`` runs JSON-declared dataflows: read named inputs,
  add fields and filter rows with SQL expressions, write files and tables
  (append, overwrite, keyed upsert).
* ``ledgerflow.plans.audit`` compares snapshots of a keyed table and finds
  groups whose total differs from the sum of their parts.
* ``ledgerflow.plans.reports`` and ``ledgerflow.plans.jobs`` hold the reports
  over yearly population files.
* ``ledgerflow.streaming`` runs the same work continuously as files land.
"""

__version__ = "0.1.0"
