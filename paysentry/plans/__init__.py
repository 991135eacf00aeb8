"""End-to-end jobs.

Each public function here takes ``(spark, data_dir)``, reads the archive and
topic tables it needs from ``data_dir`` (``payments.parquet``,
``payment_messages.parquet``, ``alert_messages.parquet``) and returns the job's
result as a DataFrame. Jobs that write tables or run streams do so under the
session's checkpoint folder and return what they wrote.
"""
