"""As-of join: the newest right-hand row at or before each left-hand row.

The time line of each key is cut into stretches.  Inside a stretch a running
maximum finds the match; the newest row of all earlier stretches is carried in
as one value.  A key that holds a large part of all rows is thus spread over
many tasks, and no pair of rows that doesn't match is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str], at: str, match: str,
              stretch_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``match`` to ``left``: the greatest ``right`` value of an equal key that isn't after ``at``.

    ``right`` has the key columns ``on`` and a struct ``match`` whose first
    field is its time; later fields break ties.  A NULL in a key or time matches
    nothing.  Every left row comes back once, its match NULL if there is none.
    """
    first = right.schema[match].dataType.fieldNames()[0]

    def known(*columns: Column) -> Column:
        return reduce(and_, [c.isNotNull() for c in columns])

    complete = known(*map(F.col, on), F.col(at))
    rows = left.select(F.struct(*left.columns).alias("_row"), *on, F.col(at).alias("_at"), complete.alias("_complete"))
    values = right.select(*on, match, F.col(match)[first].alias("_at")).where(known(*map(F.col, on), F.col("_at")))
    both = (rows.where("_complete").drop("_complete").unionByName(values, allowMissingColumns=True)
            .withColumn("_stretch", F.floor(F.unix_seconds("_at") / stretch_seconds)))
    so_far = Window.partitionBy(*on, "_stretch").orderBy("_at")
    before = Window.partitionBy(*on).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*on, "_stretch").agg(F.max(match).alias("_newest"))
               .select(*on, "_stretch", F.max("_newest").over(before).alias("_carried")))
    matched = (both.withColumn("_near", F.max(match).over(so_far)).where("_row IS NOT NULL")
               .join(carried, [*on, "_stretch"])
               .select("_row.*", F.coalesce("_near", "_carried").alias(match)))
    nothing = F.lit(None).cast(right.schema[match].dataType).alias(match)
    return matched.unionByName(rows.where(~F.col("_complete")).select("_row.*", nothing))
