"""Declared schemas of the three input tables."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("rated_at", LongType()),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("gender", StringType()),
        StructField("age", IntegerType()),
        StructField("occupation", IntegerType()),
        StructField("zip_code", StringType()),
    ]
)

BY_NAME = {"movies": MOVIES, "ratings": RATINGS, "users": USERS}
