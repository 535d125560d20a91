"""Operations for preparing text corpora to train language models.

Each module holds one operation as functions from DataFrame to DataFrame,
followed by a function of ``(spark, folder)`` that applies it to the tables in
a folder. All of them read whole texts and return a row for every document.

Functions that run inside Python workers are sent along with the job, so
executors need the libraries these modules import (numpy, pyarrow, xxhash,
zstandard) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
