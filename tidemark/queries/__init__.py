"""Jobs and reports over a directory of Parquet tables, exposed as functions of `(spark, data_dir)`.

The input directory is never modified. Jobs write to a temporary replica in scratch space and return
what they wrote. Each `*_sql` module holds the DuckDB reference SQL used to test the matching module.
"""
