"""reelhouse: a movie-ratings warehouse and its analytics as Spark jobs.

Subpackages: ``functions`` (column functions), ``operators`` (reusable DataFrame
operators), ``sources`` (raw tables, CSV, catalog tables), ``plans`` (loads, analytics,
quality, sketches, warehouse build, recommendations) and ``streaming``. Runnable jobs
taking ``(spark, folder)`` are in :mod:`reelhouse.jobs` and
:mod:`reelhouse.streaming.jobs`.
"""

__version__ = "0.1.0"
