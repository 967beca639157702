"""The row before or after each row of a key, for keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, key: str, time: str, value: Column, name: str, following: bool = False) -> DataFrame:
    """df with the value that the key's row just before (or following) has, null where there is none.

    One window over a key would sort all its rows in one task.  Rows are therefore ordered within
    a key's days, and the days of a key are linked by their first and last rows alone.  Times are
    distinct within a key and not null; the value is never null itself (use a struct).
    """
    rows = df.withColumns({"_day": F.col(time).cast("date"), "_value": value})
    order = F.col(time).desc() if following else F.col(time).asc()
    near = rows.withColumn("_near", F.lag("_value").over(Window.partitionBy(key, "_day").orderBy(order)))
    edge = F.min_by("_value", time) if following else F.max_by("_value", time)
    days = rows.groupBy(key, "_day").agg(edge.alias("_edge"))
    day = F.col("_day").desc() if following else F.col("_day").asc()
    days = days.withColumn("_other", F.lag("_edge").over(Window.partitionBy(key).orderBy(day))).drop("_edge")
    joined = near.join(days, [key, "_day"])
    return joined.withColumn(name, F.coalesce("_near", "_other")).drop("_day", "_value", "_near", "_other")
