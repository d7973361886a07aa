"""Text corpus preparation for language model training: filter, score, deduplicate, tokenize, pack and archive.

Code that runs inside tasks is pickled by value with each job, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
