"""civicledger: a Spark-native warehouse for a paged public-works investment registry.

Raw JSON records are landed per load ("run"), audited, typed and deduplicated
into Silver tables, modelled into Gold facts, dimensions and bridges keyed by
snapshot, and queried on the newest complete snapshot.  Every step is a lazy
Spark DataFrame plan built from built-in SQL functions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
