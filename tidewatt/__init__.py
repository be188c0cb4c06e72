"""Tidewatt: a PySpark lakehouse for grid emission readings that are revised after publication.

Feed responses become keyed messages, Bronze keeps every observation, Silver keeps the latest
revision of each half hour, and dashboards, audits, reports and models are computed from both.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
