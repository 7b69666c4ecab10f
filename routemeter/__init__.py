"""Route adherence analytics on Spark.

Measures how closely field merchandisers follow their planned store visits:
done and planned visits and an adherence percentage by area, leader, worker,
economic group and retail chain, over the reference day, the Monday-to-Saturday
week and the month to date, leaving out holidays and off-route visits. The
figures feed scorecards, rendered Portuguese reports and a day-partitioned
outbox table with one item per recipient.

Every function takes and returns DataFrames; ``run_date`` is an ordinary key,
so a daily run is a backfill of one date.
"""

from routemeter.settings import Settings

__all__ = ["Settings"]
