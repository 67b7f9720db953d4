"""Catalog jobs as functions of (spark, data folder).

Each job reads the tables it needs from the data folder, runs as one lazy
Spark plan and returns a DataFrame; nothing is collected on the driver.
Modules group the jobs by stage of the catalog's life:

- ``cleaning``: raw records to typed, limit-checked catalog rows
- ``loading``: last-wins deduplication and the upsert into the catalog
- ``reports``: summaries read from the catalog table
- ``landing``: landed JSON bodies, their checks and feed statistics
- ``profiles``: data-quality profiles of the raw records
- ``history``: the catalog as it stood after each applied snapshot
- ``daily``: the whole daily ingest, its run log and derived tables
- ``revisions``: changes for a copy of the catalog, undone loads, new columns
- ``exports``: JSON Lines export and re-import
- ``streams``: the same work fed by Structured Streaming

Where a job's result can be stated in plain SQL, a ``*_SQL`` constant
beside it holds that statement (DuckDB dialect, tables as views named after
the data folder's tables); the tests compare the job with it.
"""
