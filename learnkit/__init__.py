"""learnkit: labelled-data, text and click-log jobs expressed as Spark DataFrame plans.

The package is organised by role:

- ``sources``    readers and writers (Parquet tables, CSV, LIBSVM, label-prefixed text,
                 word-vector text, TFRecord, model save/load).
- ``functions``  column expressions (text cleaning, tokenising, hashing, time parsing).
- ``operators``  table-to-table operators (sampling, features, evaluation, similarity
                 joins, segmentation, sketches).
- ``models``     learners that Spark MLlib lacks, built from joins and aggregates
                 (maximum entropy, Newton boosting, character language models) or
                 trained data-parallel by parameter averaging.
- ``plans``      whole jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
- ``streaming``  Structured Streaming jobs with checkpointed, exactly-once sinks.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Python UDFs defined in this package are shipped to workers by value, so the
# workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
