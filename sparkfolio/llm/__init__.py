"""Preparing text corpora for language-model training.

Each module holds one operator: a general function from DataFrames to a
DataFrame, and a ``run_*`` function that applies it to the tables of a folder.
Functions of this package that run in Python workers are shipped to them with
the job, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
