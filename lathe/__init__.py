"""lathe: Spark-native streaming ETL building blocks for factory quality-control feeds.

The package is organised by role:

* ``functions`` - column expressions (JSON checks, labels, time helpers).
* ``operators`` - DataFrame-to-DataFrame operators (validation, CDC typing,
  lookups, co-group, interval joins, windows, watermarks, count-or-timeout batching).
* ``sources`` - readers for topics, databases, workbooks and generated rows.
* ``sinks`` - batched callbacks, record sinks, search-index and topic writers.
* ``streaming`` - Structured Streaming jobs and stateful processors.
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]


def _ship_by_value() -> None:
    """Let executors run this package's Python steps without installing it: the
    functions handed to ``mapInPandas`` are serialized with their code."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
