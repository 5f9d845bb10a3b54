"""The publishing platform's jobs and reports over its raw input tables.

Each public function takes ``(spark, data_dir)``, reads the raw tables it
needs from ``data_dir`` and returns a DataFrame. Reports are lazy; jobs that
publish write their tables first and return them read back.
"""
