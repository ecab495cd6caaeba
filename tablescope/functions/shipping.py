"""Shipping Python helpers to executors.

Functions passed to ``mapInPandas`` are pickled on the driver.  Registering their
module to be pickled by value means executors need no installed copy of this
package: the helper travels with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
