"""Reports and maintenance over the people table the stream writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall import catalog
from landfall.session import scratch_path
from landfall.sources import fs

# Counts people per age band and gender: the warehouse's standard report.
PEOPLE_BY_BAND_AND_GENDER_SQL = (
    "SELECT age, gender, count(*) AS n FROM people_db.people GROUP BY age, gender"
)

# Counts per age band and gender, with per-band subtotals and a grand total.
PEOPLE_ROLLUP_SQL = """
SELECT age, gender,
       CASE grouping_id(age, gender) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       count(*) AS n
FROM {table}
GROUP BY ROLLUP (age, gender)
"""


def warehouse_sql(spark: SparkSession, sql: str = PEOPLE_BY_BAND_AND_GENDER_SQL, args: dict | None = None) -> DataFrame:
    """Run a user's SQL over the managed tables."""
    return catalog.query(spark, sql, args)


def people_rollup(spark: SparkSession, table: str = "people_db.people") -> DataFrame:
    """Counts per (age band, gender), per band and overall, tagged by level 0, 1, 2."""
    return spark.sql(PEOPLE_ROLLUP_SQL.format(table=table)).select(
        "age", "gender", F.col("level").cast("int"), "n"
    )


def age_band_gender_share(people: DataFrame) -> DataFrame:
    """Per band and gender: the row count and its share of the band."""
    counts = people.groupBy("age", "gender").agg(F.count(F.lit(1)).alias("n"))
    band_total = F.sum("n").over(Window.partitionBy("age"))
    return counts.withColumn("share", F.col("n") / band_total)


def distinct_people(people: DataFrame) -> DataFrame:
    """One row per distinct (id, name, age, gender), nulls equal, with its number of copies."""
    return people.groupBy("id", "name", "age", "gender").agg(F.count(F.lit(1)).alias("copies"))


def rewrite_without_repeats(spark: SparkSession, table: str, new_location: str) -> DataFrame:
    """Make ``table`` hold each of its distinct rows once; returns those rows with how many ``copies`` there were.

    The rows are written to ``new_location``, to which the table is then pointed in
    one catalog update; files in the old one stay for its readers.  A stream that
    wrote the table can't go on with it: its guard refuses, because the sink
    would list only its own new files.
    """
    if fs.exists(spark, new_location):
        raise ValueError(f"{new_location} exists already")
    counted = scratch_path(spark, "copies")
    people = distinct_people(spark.table(table))
    people.write.parquet(counted)
    copies = spark.read.schema(people.schema).parquet(counted)
    copies.select(*spark.table(table).columns).write.parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return copies


def export_partitioned(people: DataFrame, path: str, column: str = "age") -> None:
    """Write columnar files under one folder per value of ``column``, replacing the export.

    Rows are rebalanced by that value, which gathers small folders into few files
    and lets several tasks write a large one.
    """
    people.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_export(spark: SparkSession, path: str, column: str = "age") -> DataFrame:
    """Read a partitioned export; the partition value comes back from the folder name as text."""
    df = (spark.read.option("basePath", path)
          .schema(f"id int, name string, gender string, {column} string").parquet(path))
    return df.select("id", "name", column, "gender")
