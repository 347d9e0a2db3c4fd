"""cartwise: cart add-on recommendation analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that works on all
carts, orders or impressions at once.  ``cartwise.plans`` wires the operators
into jobs that read the raw tables from a folder and return a result frame.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so the grouped pandas operators
    run on executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
