"""Statistical tests, models and filters for arbitrarily long series, such as raw sensor or minute-level data.

Each series is split into segments that tasks process independently. Segments exchange small summaries through a tree
aggregation and a downward pass, so no task ever holds a full series, or even all of its summaries. Results match those
of the unsplit series regardless of the segment boundaries.

The entry point is :class:`panelcast.segmented.series.LongSeries`.
"""
