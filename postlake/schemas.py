"""Fixed schemas of the records and tables the engine reads and writes."""

from pyspark.sql import types as T

# Hour partition columns of every stored post table (UTC creation hour).
HOUR_PARTS = ["year", "month", "day", "hour"]

# Landing table columns in table order (the hour parts come last).
LANDING_COLUMNS = [
    "created_at", "text", "likes", "retweet_count", "impression_count",
    "tweet_id", "user_id", "user_followers_count", "user_name", "full_username",
    "user_location", "user_verified", "country_code", "lang", "country_name",
    "city", "year", "month", "day", "hour",
]

LANDING = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("impression_count", T.IntegerType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_followers_count", T.IntegerType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("Full_UserName", T.StringType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("user_verified", T.BooleanType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

# Raw stream delivery: one JSON line with its sequence number and arrival time.
POST_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The JSON post as delivered.  Every leaf is read as a string so that numbers
# sent as strings ("7") survive parsing and are cast explicitly afterwards.
_S = T.StringType()
POST_JSON = T.StructType([
    T.StructField("id", _S),
    T.StructField("author_id", _S),
    T.StructField("created_at", _S),
    T.StructField("text", _S),
    T.StructField("lang", _S),
    T.StructField("conversation_id", _S),
    T.StructField("public_metrics", T.StructType([
        T.StructField("like_count", _S),
        T.StructField("retweet_count", _S),
        T.StructField("impression_count", _S),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", _S),
        T.StructField("username", _S),
        T.StructField("name", _S),
        T.StructField("location", _S),
        T.StructField("verified", _S),
        T.StructField("public_metrics", T.StructType([
            T.StructField("followers_count", _S),
        ])),
    ])),
    T.StructField("place", T.StructType([
        T.StructField("country_code", _S),
        T.StructField("country", _S),
        T.StructField("full_name", _S),
    ])),
])

_PAGE_POST = T.StructType([
    T.StructField("id", _S),
    T.StructField("author_id", _S),
    T.StructField("created_at", _S),
    T.StructField("text", _S),
    T.StructField("lang", _S),
    T.StructField("conversation_id", _S),
    T.StructField("source", _S),
    T.StructField("geo", T.StructType([T.StructField("place_id", _S)])),
    T.StructField("public_metrics", T.StructType([
        T.StructField("like_count", T.IntegerType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("impression_count", T.IntegerType()),
    ])),
])

_PAGE_USER = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("username", _S),
    T.StructField("created_at", _S),
    T.StructField("description", _S),
    T.StructField("verified", T.BooleanType()),
    T.StructField("location", _S),
    T.StructField("public_metrics", T.StructType([
        T.StructField("followers_count", T.IntegerType()),
    ])),
])

_PAGE_PLACE = T.StructType([
    T.StructField("id", _S),
    T.StructField("full_name", _S),
    T.StructField("name", _S),
    T.StructField("country", _S),
    T.StructField("country_code", _S),
    T.StructField("place_type", _S),
])

# One fetched search-response page.
SEARCH_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(_PAGE_POST)),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(_PAGE_USER)),
        T.StructField("places", T.ArrayType(_PAGE_PLACE)),
    ])),
    T.StructField("meta", T.StructType([
        T.StructField("result_count", T.IntegerType()),
        T.StructField("newest_id", _S),
        T.StructField("oldest_id", _S),
        T.StructField("next_token", _S),
    ])),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.FloatType()),
])

FUNCTION_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lang", T.StringType()),
])
