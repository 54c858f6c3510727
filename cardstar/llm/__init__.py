"""Preparing text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the machines of a cluster
# need the libraries these import but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
