"""Headerless CSV outputs of the jobs.

``write_result`` overwrites a folder. With ``order_by`` it produces one file
whose rows are in that order: the data is first brought to one partition and
then sorted inside it, because a sort done before a repartition is not kept.
Only small, final results (a top-k, one row per zone) are written that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_result(df: DataFrame, path: str, order_by: list[Column | str] | None = None,
                 quote_all: bool = False, columns: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as headerless CSV; one ordered file if ``order_by``.

    ``columns`` selects what is written after ordering, so a file can be
    ordered by a column it does not contain.
    """
    out = df
    if order_by is not None:
        out = df.repartition(1).sortWithinPartitions(*order_by)
    if columns is not None:
        out = out.select(*columns)
    # Values are written exactly as they are: no trimming of surrounding spaces.
    writer = (
        out.write.mode("overwrite")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def write_count_report(spark: SparkSession, name: str, count: int, path: str) -> None:
    """Overwrite ``path`` with a one-column CSV of two rows: the query name, then the count."""
    report = spark.createDataFrame([(name,), (str(count),)], "value STRING")
    report.coalesce(1).write.mode("overwrite").option("header", "false").csv(path)
