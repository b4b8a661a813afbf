"""ledgerwatch: Spark jobs for a bank's fraud, financial-crime, security and
customer-experience analytics.

Each job is a chain of lazy DataFrame transforms (``ledgerwatch.plans``) over
the raw tables read by ``ledgerwatch.sources``; streaming variants live in
``ledgerwatch.streaming``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so Pandas UDFs
    run on executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
