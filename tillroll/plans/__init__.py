"""End-to-end jobs.  Each public job takes a Spark session and the folder
holding the source tables (``invoice_lines``, ``invoice_lines_legacy``,
``csv_drops`` and ``segment_names`` as Parquet) and returns a DataFrame."""
