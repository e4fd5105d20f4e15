"""topicland: load a topic of JSON messages into analytics tables with Spark, and report on it.

Subpackages:

* ``functions``: column expressions (the strict JSON rules, UTC time, text unification);
* ``operators``: DataFrame operators (validate/decode, transforms, target tables, per-partition
  sequences, consumer commits, checked broadcasts);
* ``sources``: reading and publishing topics, Parquet-folder and JDBC tables, run folders;
* ``plans``: the load pipeline and ready-made jobs and reports;
* ``streaming``: the streaming load, watermark, restarts and bounded replays.
"""

__version__ = "0.1.0"
