"""tickline: market price-feed analytics on Apache Spark.

The package turns captured price-API responses into tick messages, archives
tick messages into a history table, and computes per-asset price statistics,
live over event-time windows and in batch over trailing periods, plus the
data-quality and log-health reports that keep such a feed honest.

Layout:

* ``tickline.functions``  column expressions (JSON validation, numbers, time)
* ``tickline.operators``  ``DataFrame -> DataFrame`` transformations
* ``tickline.sources``    readers and writers (tables, topic log, JDBC, console)
* ``tickline.streaming``  Structured Streaming jobs
* ``tickline.plans``      named batch jobs over a folder of tables, and the CLI
"""

__version__ = "0.1.0"
