"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing and archives."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so those need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
