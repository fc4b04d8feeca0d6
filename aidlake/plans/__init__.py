"""Named jobs: each reads tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file per
table (``registrations.parquet``, ``registration_csv.parquet`` and so on). Jobs whose
result can be stated in SQL carry that SQL, for DuckDB over the same tables, as a
module-level constant beside them; the test suite compares the two.
"""
