"""Daily market reports, audits and analytics from intraday price bars, built on PySpark."""

import sys

from pyspark import cloudpickle

from barmill.operators.report import daily_report
from barmill.plans.report_job import run_backfill, run_report_job
from barmill.plans.settings import JobSettings, load_settings
from barmill.schema import BarRoles, ReportNames

__all__ = [
    "BarRoles",
    "JobSettings",
    "ReportNames",
    "daily_report",
    "load_settings",
    "run_backfill",
    "run_report_job",
]

# Pickle by value so that the NumPy helpers are serialized with each task and executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
