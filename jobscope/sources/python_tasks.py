"""Make helper modules available to Python tasks without installing the package.

Functions of a registered module are serialized by value together with the
task, so executors need only PySpark, pandas and the standard library.
"""

from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
