"""Operators that prepare text corpora for training language models.

Functions of this package travel to the executors with each job, so the
executors need numpy, pyarrow, xxhash and pyahocorasick, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
