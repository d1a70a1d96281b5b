"""Operators that prepare text corpora for training language models.

Functions of this package travel to the executors with the job that uses
them, so the executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
