"""tabulant: Spark-native batch analytics for a clinical-study registry and a
machine-fault data set.

Modules:

* ``sources``   - declared-schema readers, delimited-line and ZIP ingest,
                  catalog tables, partitioned writes and snapshot merges.
* ``functions`` - column expressions (month parsing, item splitting,
                  keyed uniform hashes, missing-value tests).
* ``operators`` - reusable DataFrame operators (anti joins, pivots, top-k,
                  ordered cumulative sums, quantiles, profiles, ROC/AUC,
                  keyed sampling and splitting).
* ``models``    - feature pipelines, tree-ensemble training, evaluation,
                  tuning and model persistence on Spark ML.
* ``plans``     - the registry and fault analyses, one function per job.
* ``streaming`` - Structured Streaming jobs over landing and arrival streams.
"""

__version__ = "0.1.0"
