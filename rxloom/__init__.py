"""rxloom: specialty-pharma commercial analytics as Spark DataFrame jobs.

The library turns raw distributor, pharmacy and patient-status feeds into
warehouse outputs: restatement-aware sales history, a US business calendar,
referral milestones and therapy stints, pharmacy inventory cross-tabs, one
conformed sales fact table and share-of-total donut layouts.

Layout:

- ``functions``  Column -> Column expressions (codes, keys, fingerprints, holidays).
- ``operators``  DataFrame -> DataFrame building blocks, one module per domain.
- ``sources``    declared table schemas, readers and validated file loads.
- ``plans``      end-to-end jobs over a folder of tables, ``job(spark, base_dir)``.
- ``streaming``  Structured Streaming and incremental-merge versions of the jobs.
"""

__version__ = "0.1.0"
