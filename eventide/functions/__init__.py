"""Column builders and the small Python helpers that run inside Spark tasks."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of a module by value when Spark sends them to executors.

    Python code that runs inside tasks (pandas UDFs, ``mapInPandas`` functions) then needs
    no installed copy of this package on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
