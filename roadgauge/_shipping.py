"""Make the package's task-side code available to Python workers.

Functions that run inside Spark tasks (the NumPy network, the Unicode
normalizer) are pickled by value, so executors need neither an installed
copy of the package nor an extra file shipped beside the job.
"""

from __future__ import annotations

import roadgauge

_done = False


def ship_by_value() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(roadgauge)
    _done = True
