"""Tabular modelling on Spark.

Feature preparation, regression, classification, clustering and their
diagnostics, written against the public DataFrame and ML APIs. Every result
is an ordinary DataFrame so it can be joined, written or checked like any
other table.

Sub-packages:

* ``sources``   - reading tables and delimited text.
* ``functions`` - column expressions (lenient casts, keyed hashing, vectors).
* ``operators`` - schema-independent operators: versioning, validation,
  feature preparation, model fits and their reports, curves, clustering.
* ``plans``     - the stroke-screening jobs built from those operators.
* ``streaming`` - incremental versions of the intake, versioning and scoring
  jobs on Structured Streaming.
"""

__version__ = "0.1.0"
