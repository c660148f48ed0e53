"""Spark jobs for the data work around a CTC text recogniser for cropped images.

Functions that run on executors (Arrow kernels, file writers) are pickled by
value, so executors need numpy and pyarrow but not this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
