"""Ship functions that run in Python workers together with their code.

Functions passed to ``applyInPandas`` and friends are pickled by reference to
their module, so workers would need this package installed.  Registering a
module for pickling by value sends its functions' code with each task
instead; clusters may still ship the package with ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
