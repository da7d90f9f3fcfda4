"""Ratings analytics and collaborative-filtering recommendations on Spark.

The package is organised by role:

* ``sources``    reading the ratings store, landing CSV files, and a small
                 versioned Parquet table store for job outputs;
* ``functions``  column expressions (hash buckets, stand-in factors, text
                 normal forms, CSV line rules, time parsing);
* ``operators``  DataFrame-to-DataFrame building blocks (aggregates, joins,
                 ALS fitting, scoring, evaluation, top-k);
* ``plans``      end-to-end jobs that take ``(spark, tables_dir)`` and return
                 a DataFrame;
* ``streaming``  Structured Streaming jobs over the ratings stream.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions from this package that run inside Python workers are pickled
    # by value, so executors need not have the package installed.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
