"""starmart: a PySpark engine for building and querying retail star schemas.

The package is organised by layer:

* ``starmart.sources``   - declared source schemas, readers and writers.
* ``starmart.functions`` - column expressions (keys, dates, money, seeded draws).
* ``starmart.operators`` - generic DataFrame -> DataFrame operators: joins,
  history (slowly changing dimensions), data quality, measures, loading
  patterns, Data Vault and synthetic data.
* ``starmart.plans``     - the retail warehouse composed from the operators:
  staging models, dimensions, the order fact, checks, the build and reports.
* ``starmart.streaming`` - Structured Streaming jobs for the fact and CDC feeds.
"""

__version__ = "0.1.0"
