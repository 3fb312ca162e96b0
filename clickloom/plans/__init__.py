"""End-to-end jobs: each reads tables from a directory, applies operators, writes any outputs and returns a DataFrame.

All jobs take ``(spark, data_dir)`` followed by keyword options. Jobs that write also take ``work_dir``. Pass a previous
run's directory to resume or update it; if omitted, the job starts from scratch under ``spark.checkpoint.dir``.
"""
