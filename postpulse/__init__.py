"""postpulse: social-post trend analytics on Spark.

Selects posts by keyword, language, place and date; cleans and tokenises their
text; keeps running hashtag and word totals over tables and streams; publishes
top-k snapshots per location; summarises sentiment and category labels; and
searches a video catalogue.  Everything is expressed with DataFrame, SQL and
Structured Streaming operations so that Spark plans, partitions and scales it.
"""

__all__ = ["session"]
