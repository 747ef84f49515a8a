"""Ship executor-side Python code with the job.

Functions run on executors (``mapInPandas``, ``applyInPandas``) are pickled
by value, so executors need only PySpark, pandas and pyarrow installed,
not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
