"""pedalflow: bike-share trip loading and analytics as Spark DataFrame jobs.

The package turns CSV and ZIP drops of trip records, whose layouts change
over time, into one typed trips table, and builds a station dimension, a
yearly slice, a daily per-station fact and a set of reports on top of it.
Everything is expressed with the DataFrame API so that Catalyst can push
filters into the Parquet scans, prune columns and aggregate partially before
each shuffle.
"""

