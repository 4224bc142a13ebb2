"""pollwise: Spark jobs over polled snapshots of cumulative counters.

A feed of issues is polled every hour; each issue carries a cumulative call
counter. pollwise lands those polls as snapshot rows, keeps a replayable raw
archive, and turns the history into hourly activity per category with top-k
rankings, chart-ready view datasets and table inspection, in batch and with
Structured Streaming. Everything is expressed with the DataFrame API so that
Catalyst prunes, pushes down and plans the work.
"""

__version__ = "0.1.0"
