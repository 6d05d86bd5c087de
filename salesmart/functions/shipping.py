"""Making task-side Python code available on executors without installing it.

Functions that run inside Spark tasks (the workbook decoder) are pickled by reference by default, which means
every executor must be able to import this package. Registering their
modules for pickling by value sends the code itself with each task instead,
so a job runs on a cluster where only PySpark is installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*module_names: str) -> None:
    """Pickle the named (already imported) modules' functions by value."""
    for name in module_names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
