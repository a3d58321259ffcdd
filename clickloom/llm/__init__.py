"""Corpus operators for training-data pipelines.

Functions and classes of this package that run on executors travel with the job, so
executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
