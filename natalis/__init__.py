"""natalis: low-birth-weight analytics on Spark.

The package turns live-birth registry tables into published prevalence
summaries, trains and applies a low-birth-weight risk model with Spark ML,
evaluates and calibrates logged model scores, and runs document retrieval and
question answering as batch jobs over tables.

Layout:

* ``functions``  -- Column expressions (date parsing, state lookups, flags, bands).
* ``sources``    -- Readers and writers (registry tables, export lines, CSV summaries,
  state shapes, page documents, vector tables).
* ``operators``  -- DataFrame -> DataFrame building blocks (rates, metrics, sampling,
  features, models, calibration, chunking, retrieval, answering).
* ``plans``      -- Jobs over a folder of tables, each ``job(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.4.0"
