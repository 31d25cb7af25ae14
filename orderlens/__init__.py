"""orderlens: marketplace order analytics and review prediction on Apache Spark.

The package turns raw marketplace extracts (orders, order lines, payments,
reviews, customers, products, sellers, category names and zip-code locations)
into audited, typed tables, one fact row per reviewed order, a model table,
and tuned binary classifiers that predict whether a buyer leaves a positive
review.  Everything is expressed as lazy DataFrame plans so Catalyst can prune
columns, push filters into the Parquet scans and choose join strategies.

Layout:

* ``sources``    - declared schemas, table readers, CSV extracts.
* ``functions``  - column-level helpers (time parsing, ordered concatenation).
* ``operators``  - generic DataFrame operators (profiling, histograms, joins,
  encoders, splits, metrics, approximate summaries).
* ``plans``      - the named jobs over the marketplace tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  - Structured Streaming and batch-merge maintenance jobs.
* ``ml``         - classifier wrappers, second-order boosting, random search.
"""

__version__ = "0.1.0"
