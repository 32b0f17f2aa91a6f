"""Named jobs. Each public job is a function of ``(spark, tables_dir)`` that
reads the tables it needs from ``tables_dir`` and returns a DataFrame; the
DataFrame-level logic beside it can be reused on any frame."""
