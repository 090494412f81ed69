"""ratinglab: rating analytics on Spark.

Load user-item rating data, make repeatable stratified holdouts, profile ratings,
fit regularised additive models (item, user, week, genre and release-year effects),
compare them by RMSE and look for latent structure in the residuals, all as
DataFrame jobs that scale out on a cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's task functions to Python workers by value, so
    executors run them without the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
