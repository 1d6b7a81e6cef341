"""Bus telemetry and GTFS timetable analytics on Spark.

Layers: ``functions`` (column expressions), ``sources`` (scans and stores),
``operators`` (DataFrame to DataFrame steps), ``plans`` (jobs and reports)
and ``streaming`` (incremental jobs).
"""
