"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its task code is pickled by value with each
job, so executors need its third-party dependencies installed but not the package itself.
"""

from pyspark import cloudpickle

import loanlens

cloudpickle.register_pickle_by_value(loanlens)
