"""Named jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job is a function ``(spark, data_dir) -> DataFrame``. ``data_dir`` holds
one Parquet file per table (``complaint_rows.parquet``, ``csv_drops.parquet``,
the published ``pub_*`` star, ...). Jobs that write tables put them in a fresh
folder under the session's work directory and return what they read back.
"""
