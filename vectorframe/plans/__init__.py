"""Whole jobs over a folder of named Parquet tables.

Every public job takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir/<name>.parquet`` and returns a DataFrame.  Jobs that write
outputs put them in a fresh folder under the session's working folder
(see :func:`vectorframe.session.work_dir`).
"""
