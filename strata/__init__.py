"""strata: a layered analytical warehouse built on PySpark.

Raw daily extracts are loaded into a dated raw layer (ODS), cleaned and joined
into one wide detail table per business group (DWD), and summarised into
detail and summary reports (DWS/ADS) written as dated, tenant-sorted
partitions with idempotent reloads and retention.  Table metadata is kept as
DataFrames too, so catalog flattening, lineage, vector search and modelling
audits run as ordinary Spark jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
