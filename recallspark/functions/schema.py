"""The published neighbour schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("roleid", T.StringType()),
        T.StructField("clubid", T.StringType()),
        T.StructField("ranking", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)

RESULT_COMMENTS = {
    "roleid": "player ID as exported",
    "clubid": "recommended club ID",
    "ranking": "rank of the club for this player, 0 is the nearest",
    "distance": "squared Euclidean distance between player and club vectors",
}
RESULT_TABLE_COMMENT = "nearest clubs per player from batch embedding retrieval"


def to_result_schema(
    df: DataFrame,
    query_col: str = "query_id",
    item_col: str = "item_id",
    ranking_col: str = "ranking",
    distance_col: str = "distance",
) -> DataFrame:
    """Project neighbour rows to ``roleid string, clubid string, ranking int, distance double``.

    Integer IDs become their decimal text; nothing is dropped or deduplicated.
    """
    return df.select(
        F.col(query_col).cast("string").alias("roleid"),
        F.col(item_col).cast("string").alias("clubid"),
        F.col(ranking_col).cast("int").alias("ranking"),
        F.col(distance_col).cast("double").alias("distance"),
    )
