"""salescast: monthly demand preparation and forecasting on Spark.

The package turns raw point-of-sale lines into typed, audited, cleaned
sales; aggregates them to monthly demand per item and per restaurant;
builds regular monthly series; and fits, scores and selects forecast models
for every series at once.

Layout:

* ``sources``   -- table schemas, readers and writers (Parquet, CSV, JDBC).
* ``functions`` -- column expressions (typing rules, calendar helpers,
  distribution tails) that stay inside Spark's JVM.
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning, audits,
  series construction, smoothing models, decomposition and evaluation.
* ``plans``     -- end-to-end jobs over a folder of input tables.
* ``streaming`` -- the same preparation as incremental Structured Streaming
  jobs.
"""

__version__ = "0.1.0"
