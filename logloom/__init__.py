"""Log analytics on Spark: reports, audits, search, live monitoring and machine learning models."""

import sys

from pyspark import cloudpickle

from logloom.session import build_session
from logloom.settings import ReportSettings

__all__ = ["ReportSettings", "build_session"]

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
