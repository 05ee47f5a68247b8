"""Jobs and reports for three datasets: bank contacts, card payments and shop members.

Functions that take ``(spark, data_dir)`` read their tables from ``<data_dir>/<table>.parquet`` and write any
output to the cluster's shared directory unless a target is given. Functions named ``run_...`` are end-to-end
jobs that accept any input location. A ``.sql`` file next to a function and with the same name holds the
equivalent DuckDB query, and the tests compare the two results.
"""
