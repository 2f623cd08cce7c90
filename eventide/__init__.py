"""Keyed event-stream operators and jobs on Apache Spark.

Subpackages:

* ``sources``: reading topic exports with the declared envelope, replay removal, changelog tables;
* ``functions``: column expressions (text, numbers, payload codecs);
* ``operators``: reusable DataFrame operators (scans, windows, sessions, joins, aggregates, sketches, keyed state);
* ``plans``: the jobs, one function per job taking ``(spark, base_dir)``;
* ``streaming``: Structured Streaming forms of the stateful jobs;
* ``sinks``: atomic table writes and the shared work folder.
"""

import sys as _sys


def _ship_code_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Keyed steps and sketches run inside ``mapInPandas`` and state functions;
    pickling by value means the workers need PySpark only, not an installed
    copy of this package.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_code_by_value()
