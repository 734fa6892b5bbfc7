"""Spark-native analytics for city service requests.

Harmonizes request feeds, cleans labels and text, samples and splits, trains and
evaluates category classifiers and resolution-time regressors against simple
baselines, finds latent issues with word and sentence vectors, clustering and
topic models, detects trending terms, assigns requests to districts, profiles
each area's vocabulary and triages new requests in batch or as a stream.

Every operator is a plain function from DataFrames to a DataFrame; row-level
work stays on the executors.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks (pandas UDFs and
    mapInPandas) run on executors that do not have the package installed."""
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_with_tasks()
