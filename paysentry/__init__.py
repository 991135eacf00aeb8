"""paysentry: card-payment fraud analytics on Spark.

The library decodes and archives payment messages, derives per-user trailing
features, labels transactions with rules, trains and evaluates a class-weighted
boosted-tree classifier, scores tables and streams, and summarises alerts. Every
operator is a DataFrame-in, DataFrame-out function (or a streaming job that
returns a ``StreamingQuery``), so they compose with ``DataFrame.transform`` and
run distributed on any Spark cluster.

Subpackages:

* ``functions``  - column expressions (strict time parsing, cents arithmetic,
  seeded draws, display formats).
* ``sources``    - schemas, message decoding and encoding, archive readers and
  writers.
* ``operators``  - batch operators: features, labels, cleaning, alerts,
  evaluation, model.
* ``streaming``  - Structured Streaming jobs: archiving, trailing features,
  windowed totals, scoring, alert monitoring.
* ``plans``      - end-to-end jobs that read the archive and topic tables from a
  folder and return the result of one job.
"""

__version__ = "0.1.0"
