"""tickforge: market-data analytics on Spark.

The package turns landed end-of-day price files and intraday ticks into clean
bars, returns, technical signals, model inputs, models and daily pick digests,
and offers the table, window, calendar, feature and evaluation operators that
those jobs are built from. Every operator is a DataFrame-to-DataFrame function
that runs on Spark.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not import it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
