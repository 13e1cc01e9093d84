"""sealwright: envelope encryption of identifier columns, as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or a SparkSession and table
descriptions), so a job is a Catalyst plan end to end.  The cipher runs in the
JVM through Spark's ``aes_encrypt``/``aes_decrypt``; only the drawing of fresh
random data keys uses Python, in Arrow batches.
"""
