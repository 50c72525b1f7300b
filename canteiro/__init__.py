"""canteiro: a Spark engine for the public register of construction works.

It loads landed ZIP archives of CSV files into raw all-text tables, builds the
base table of recent works with their latest area row, and keeps company and
partner tables current by looking up the responsible parties' company ids.
Every step is a DataFrame operator or a Spark job over whole tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]


def _ship_code_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Tasks then run even where the package is importable only on the driver
    (a notebook or a checkout); an installed package works the same way.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
