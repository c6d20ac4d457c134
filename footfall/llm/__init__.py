"""Text preprocessing for language model training: extraction, filtering, deduplication and encoding.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with each
task, so executors need only the third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
