"""End-to-end jobs over a folder of parquet tables (``<folder>/<name>.parquet``).

Every job takes the SparkSession and the folder, reads what it needs, and
returns a DataFrame.  Jobs that produce a table write it first (to the
``output`` folder given, or to a fresh folder under the session's checkpoint
folder) and return it read back.
"""
