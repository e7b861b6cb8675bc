"""seatwise: bus and rail ticketing analytics and bulk jobs on Apache Spark.

Every job is a function from DataFrames to DataFrames.  Reports, searches and
listings are lazy plans over a typed snapshot of the ticketing tables; bulk
commands judge a whole batch of requests at once and return their outcomes
together with the changed tables; change-feed transforms turn insert, update
and delete records into audit rows, outbox rows and inventory changes; the
streaming jobs run the same transforms continuously.
"""

from seatwise.sources.snapshot import Snapshot

__all__ = ["Snapshot"]
