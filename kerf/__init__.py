"""kerf: Spark jobs for cutting-machine telemetry.

Batch side: landed cut-parameter log lines (one JSON envelope per line) are
validated, flattened into one string row per ``RowsData`` item, profiled,
filtered, exported as CSV and saved as catalog tables.

Stream side: broker records (the Kafka record schema) are decoded, parsed
as schemaless documents, stamped with an ingest time, counted and stored
with checkpointed, replay-safe sinks.

Everything is expressed with DataFrame / Structured Streaming operators so
that Catalyst and Tungsten plan and run the work across the cluster.
"""

__version__ = "0.1.0"
