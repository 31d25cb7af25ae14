"""Named jobs over the marketplace tables.

Each job function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The DataFrame-level builders they
compose are exported too, for use on tables from any other source.  Where a
job's result can be stated in SQL, a reference query (DuckDB dialect, over
views named like the tables) sits beside it as a ``*_SQL`` constant.
"""
