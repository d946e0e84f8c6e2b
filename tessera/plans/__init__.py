"""End-to-end jobs bound to named input tables.

Every public job takes ``(spark, data_dir, **params)`` and returns a
``DataFrame``. Most results are lazy; jobs whose purpose includes writing an
output (typed tables with their quarantines, the current upsert table, a
report text file, models, JSON lines, stream sinks, a kept vocabulary) write
it before returning and hand back the written data read back.

Where a job's result can be stated in SQL, the module keeps that statement
beside the job as a constant ending in ``_SQL``; it is written for DuckDB over
views named like the input tables and is used to test the job."""
