"""eventlane: device-event ingest on Spark.

Device events travel as JSON messages on a topic, are decoded against a
declared schema and landed exactly once as JSON-lines files by a checkpointed
Structured Streaming query, and the committed files are delivered to an
object store from the executors. Around that flow sit batch audits of the
topic, the landing folders, the checkpoints and the delivery target.

Subpackages: ``functions`` (column expressions), ``sources`` (topics, tables,
landing folders), ``operators`` (DataFrame transforms and reports),
``streaming`` (the streaming jobs) and ``plans`` (ready-to-run jobs over a
folder of tables).
"""
