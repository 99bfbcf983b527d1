"""DataFrame operators over many series at once.

Operators exchange plain DataFrames in one of three layouts:

* **Raw rows**: key columns, a time column and values. A series may be of any size, so operators on
  raw rows aggregate before they shuffle or split the series over many tasks.
* **Panel**: key columns, an integer ``period`` and a ``value``, one row per calendar period. Series
  length is bounded by the number of periods, regardless of input volume.
* **Packed series**: one row per series, with its first period ``start``, its length ``n`` and its
  ``values`` as an array. Operators on packed series add columns and need no shuffle.
"""
