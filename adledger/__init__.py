"""adledger: marketing, identity and report-cleaning jobs as Spark DataFrame pipelines.

Modules:

* ``sources``   – table scans with declared schemas, loaders, report-file readers, sinks.
* ``functions`` – column expressions (exact rounding, click ids, fingerprints, date cleaning).
* ``operators`` – DataFrame-in, DataFrame-out building blocks, chainable with ``DataFrame.transform``.
* ``plans``     – end-to-end jobs over a folder of tables, each callable as ``job(spark, folder)``.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
* ``models``    – Spark ML jobs (refund risk, conversion propensity, bot cookies, forecasts).
"""

__version__ = "0.1.0"
