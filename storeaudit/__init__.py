"""storeaudit: audit and repair multi-tenant data kept in several stores, on Spark.

The data of a multi-tenant personal data store lives in three places: a relational
master (cells, entities, links, WebDAV nodes), a search index derived from it, and
a tree of blob files.  This package expresses the operations teams run against
those stores as Spark DataFrame jobs:

* audit      - records and files missing, orphaned or stale between the stores
* rebuild    - master rows turned into routed index documents
* sweep      - queued cell deletions applied to the master
* backup     - incremental snapshots with retention
* restore    - cells brought back from a dated snapshot and validated
* counters   - change detection over counter-sample logs, batch and streaming
* verify     - one job checked by another: a rebuild audited, a restore compared row by row

Layout: ``functions`` holds column expressions, ``operators`` DataFrame-to-DataFrame
building blocks, ``sources``/``sinks`` reading and writing, ``plans`` the
end-to-end jobs over a table root, and ``streaming`` the Structured Streaming forms.
"""

__version__ = "0.1.0"
