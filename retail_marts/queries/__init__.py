"""Entry points for every report and job, called as `query(spark, data_dir)` on a folder of raw Parquet tables.

Queries never modify `data_dir`. Jobs that write data use a new scratch folder on each call;
for a persistent warehouse, use `plans` and `streaming` directly.

Where a result can be expressed in DuckDB SQL, the query has a matching `<NAME>_SQL` constant. This
reference SQL favors simplicity over scalability, and the tests validate the query against it.
"""
