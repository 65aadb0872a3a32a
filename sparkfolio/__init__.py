"""sparkfolio: Spark DataFrame analyses of flight delays, a loan book, payroll,
revenue concentration and job offers scraped from saved search pages.

Every analysis is a plain function from DataFrames to a DataFrame, built from
the generic operators in :mod:`sparkfolio.operators` and the column functions
in :mod:`sparkfolio.functions`.  The ``run_*`` functions in
:mod:`sparkfolio.plans` and :mod:`sparkfolio.streaming` read the named tables
from a folder of Parquet files and return the result of one job.
"""

from sparkfolio.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
