"""Named jobs over a lake directory.

Every public function here takes ``(spark, lake_dir)`` plus keyword
parameters with the defaults of :mod:`marketlake.config`, reads the tables it
needs from ``lake_dir`` and returns a lazy DataFrame.
"""
