"""postlake: a Spark-native analytics engine for social-media posts.

Posts arrive as JSON lines or archived search-response pages, are landed as
hourly Parquet, modelled as text, time, user and geography dimensions, and
summarised into reports on sentiment, hashtag spread, influential accounts,
activity over time and geography.  Everything is expressed with the public
DataFrame / SQL / Structured Streaming API so Catalyst plans the work.
"""

__version__ = "0.1.0"
