"""Reports over raw CSV records, parsed in place on the executors.

Records are parsed straight from the records table, either
bound by position (as a schema-bound CSV reader binds them) or located by the
names in their object's header.  The catalogue side of every join is one row
per object; adaptive execution broadcasts it when it is small and otherwise
splits skewed partitions, so the object holding a large share of the records
is never one task.  Aggregates combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.csvrec import split_record
from landfall.functions.nulls import NULL_TOKENS_WITH_EMPTY, null_if_token
from landfall.functions.parse import digits_in_range
from landfall.operators.schema import inferred_type_expr
from landfall.operators.transforms import band_expr
from landfall.session import materialized, read_table
from landfall.sources.objects import (
    PEOPLE_COLUMNS, current_objects, records_by_name, records_in_files,
    records_by_position, strip_bom,
)

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def trim_blanks(c: Column) -> Column:
    """``c`` without leading and trailing spaces and tabs."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def normalized_gender(raw: Column) -> Column:
    """Lower-cased gender trimmed of spaces and tabs; null spellings and empty give null."""
    g = trim_blanks(F.lower(null_if_token(raw)))
    return F.when(g != "", g)


# Typed, positional reports.

def age_histogram(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Records per parsed age value, impossible values included."""
    typed = records_by_position(records_in_files(objects, records))
    return typed.where(F.col("age").isNotNull()).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def approx_age_quantiles(records: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate age percentiles in one pass (rank error about 1/accuracy of the count)."""
    typed = records_by_position(records).where(F.col("age").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    one = typed.agg(F.percentile_approx("age", qs, accuracy).alias("ages"))
    return one.select(
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("ages").alias("age"))).alias("i", "qa")
    ).select(F.col("qa.q").cast("double").alias("q"), F.col("qa.age").cast("int").alias("age"))


def approx_distinct_person_ids(objects: DataFrame, records: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-null ids per bucket (DataSketches sketch, about 0.4% error)."""
    typed = records_by_position(records).where(F.col("id").isNotNull())
    return (
        typed.join(objects.select("object_id", "bucket"), "object_id")
        .groupBy("bucket")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("distinct_ids"))
    )


def age_statistics_by_gender(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Count, min, max and mean of parsed ages per normalized gender, current versions only."""
    current = current_objects(objects)
    found = records_in_files(current, records.join(current.select("object_id"), "object_id", "left_semi"))
    typed = records_by_position(found).where(F.col("age").isNotNull())
    g = trim_blanks(F.lower(F.col("gender")))
    return (
        typed.withColumn("gender", F.when(g != "", g))
        .groupBy("gender")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.avg(F.col("age").cast("double")).alias("mean_age"),
        )
    )


def people_per_bucket(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Adults kept by the people transform, per bucket and age band, current versions only."""
    current = current_objects(objects).select("object_id", "bucket", "line_break")
    typed = records_by_position(records_in_files(current, records.join(current.select("object_id"), "object_id", "left_semi")))
    return (
        typed.where(F.col("age") >= 25)
        .join(current.select("object_id", "bucket"), "object_id")
        .groupBy("bucket", band_expr(F.col("age")).alias("age_band"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Record text reports.

def duplicate_records_report(records: DataFrame) -> DataFrame:
    """Non-empty record texts occurring in two or more rows, with their object spread."""
    return (
        records.where(F.col("record_text") != "")
        .groupBy("record_text")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("object_id").alias("objects"))
        .where(F.col("copies") >= 2)
    )


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample: each record is kept with probability ``fraction``.

    A hash of its key and the seed decides, so the sample doesn't depend on how the input is split.
    """
    drawn = F.pmod(F.xxhash64("object_id", "record_no", F.lit(seed)), F.lit(1 << 32))
    return records.where(drawn < int(fraction * (1 << 32)))


def object_version_diff(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Records the latest version of a key added or removed relative to the one before.

    Versions are ranked on the catalogue only; records are counted per object
    and text before the join, so the comparison is an aggregate.
    """
    key = F.struct("uploaded_at", "object_id")
    ranked = objects.groupBy("bucket", "object_key").agg(
        F.max(key).alias("latest"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("versions") >= 2)
    prev = (
        objects.join(ranked, ["bucket", "object_key"])
        .where(key < F.col("latest"))
        .groupBy("bucket", "object_key").agg(F.max(key).alias("previous"))
    )
    pair = ranked.join(prev, ["bucket", "object_key"]).select(
        "bucket", "object_key", F.col("latest.object_id").alias("latest_id"),
        F.col("previous.object_id").alias("previous_id"),
    )
    roles = pair.select("bucket", "object_key", F.col("latest_id").alias("object_id"), F.lit(1).alias("sign")) \
        .unionByName(pair.select("bucket", "object_key", F.col("previous_id").alias("object_id"), F.lit(-1).alias("sign")))
    counts = (
        records.join(roles.select("object_id"), "object_id", "left_semi")
        .groupBy("object_id", "record_text").agg(F.count(F.lit(1)).alias("c"))
    )
    delta = (
        counts.join(roles, "object_id")
        .groupBy("bucket", "object_key", "record_text")
        .agg(F.sum(F.col("c") * F.col("sign")).alias("d"))
        .where(F.col("d") != 0)
    )
    return delta.select(
        "bucket", "object_key", "record_text",
        F.when(F.col("d") > 0, "added").otherwise("removed").alias("change"),
        F.abs("d").cast("bigint").alias("n"),
    )


def csv_infer_schema(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Inferred type of every header column of every object, after null spellings are removed.

    Records are exploded to (object, position, value) and voted on in one
    grouped aggregate; header columns without values are STRING.
    """
    header_cols = objects.select(
        "object_id", F.posexplode(split_record(strip_bom(F.col("header_line")))).alias("p", "column_name"),
    ).select("object_id", (F.col("p") + 1).cast("int").alias("position"), "column_name")
    widths = objects.select("object_id", F.size(split_record(strip_bom(F.col("header_line")))).alias("w"))
    values = (
        records.where(F.col("record_text") != "")
        .join(widths, "object_id")
        .select("object_id", F.posexplode(F.slice(split_record(F.col("record_text")), 1, F.col("w"))).alias("p", "v"))
        .select("object_id", (F.col("p") + 1).cast("int").alias("position"), null_if_token(F.col("v")).alias("v"))
    )
    types = values.groupBy("object_id", "position").agg(inferred_type_expr(F.col("v")).alias("inferred_type"))
    return header_cols.join(types, ["object_id", "position"], "left").select(
        "object_id", "position", "column_name",
        F.coalesce("inferred_type", F.lit("STRING")).alias("inferred_type"),
    )


# Validation by header names.

def validate_records(objects: DataFrame, records: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its raw people fields, the columns ``also`` of its object and a validation status.

    The first failing check gives the status: blank, field_count, bad_id
    (id not ASCII digits in 1..2147483647), bad_age (age not ASCII digits in
    0..130), else valid.
    """
    r = records_by_name(objects, records, also)
    idv = null_if_token(F.col("id"))
    agev = null_if_token(F.col("age"))
    status = (
        F.when(F.col("record_text") == "", "blank")
        .when(F.col("n_fields") != F.col("header_fields"), "field_count")
        .when(~digits_in_range(F.coalesce(idv, F.lit("")), 1, 2147483647), "bad_id")
        .when(~digits_in_range(F.coalesce(agev, F.lit("")), 0, 130), "bad_age")
        .otherwise("valid")
    )
    return r.withColumn("status", status)


def valid_people(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Valid records as typed people with their order key (uploaded_at, object_id, record_no)."""
    v = validate_records(objects, records, ("uploaded_at",)).where(F.col("status") == "valid")
    return v.select(
        F.col("id").try_cast("int").alias("id"),
        "name",
        F.col("age").try_cast("int").alias("age"),
        normalized_gender(F.col("gender")).alias("gender"),
        "uploaded_at", "object_id", "record_no",
    )


def route_records(validated: DataFrame, base: str) -> tuple[str, str]:
    """Write valid records to a clean table and the others, with their status, to a quarantine table.

    One pass: rows are written once, partitioned by route, so the two tables
    are the folders ``base/route=clean`` and ``base/route=quarantine``.
    Returns their paths.
    """
    keep = ["object_id", "record_no", "record_text", *PEOPLE_COLUMNS, "status"]
    route = F.when(F.col("status") == "valid", "clean").otherwise("quarantine")
    validated.select(*keep, route.alias("route")).write.mode("overwrite").partitionBy("route").parquet(base)
    return f"{base}/route=clean", f"{base}/route=quarantine"


STATUSES = ("valid", "blank", "field_count", "bad_id", "bad_age")


def object_quality_report(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Per object, its records counted by validation status; objects without records get zeros."""
    v = validate_records(objects, records)
    counts = v.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES],
    )
    return objects.select("object_id", "bucket", "object_key").join(counts, "object_id", "left").select(
        "object_id", "bucket", "object_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", *STATUSES)],
    )




def null_token_profile(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Per people column, how often each missing-value spelling occurs as a whole field."""
    r = records_by_name(objects, records)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in PEOPLE_COLUMNS])
    return (
        r.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.token")
        .where(F.col("token").isin(*NULL_TOKENS_WITH_EMPTY))
        .groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("n"))
    )


def gender_spelling_report(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Every raw gender spelling, what the people stream stores for it, and its count."""
    r = records_by_name(objects, records)
    raw = F.nullif(F.col("gender"), F.lit(""))
    return (
        r.groupBy(raw.alias("raw_gender"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("raw_gender", F.lower("raw_gender").alias("normalized"), "n")
    )


def conflicting_person_records(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Ids whose valid records disagree on name, age or gender."""
    v = valid_people(objects, records)
    return (
        v.groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("name").alias("distinct_names"),
            F.countDistinct("age").alias("distinct_ages"),
            F.countDistinct("gender").alias("distinct_genders"),
        )
        .where((F.col("records") >= 2) & (
            (F.col("distinct_names") > 1) | (F.col("distinct_ages") > 1) | (F.col("distinct_genders") > 1)))
    )


def ingest_all_landed_objects(objects: DataFrame, records: DataFrame) -> DataFrame:
    """People fields of every current object by header name, null spellings removed, text kept."""
    current = current_objects(objects)
    found = records_in_files(current, records.join(current.select("object_id"), "object_id", "left_semi"))
    r = records_by_name(current, found)
    r = r.where(F.col("record_text") != "")
    return r.join(current.select("object_id", "bucket", "object_key"), "object_id").select(
        "bucket", "object_key", *[null_if_token(F.col(c)).alias(c) for c in PEOPLE_COLUMNS]
    )


# Query entry points over a folder of Parquet tables.

def _tables(spark: SparkSession, tables: str):
    return read_table(spark, tables, "landed_objects"), read_table(spark, tables, "object_records")


def age_histogram_query(spark: SparkSession, tables: str) -> DataFrame:
    return age_histogram(*_tables(spark, tables))


def approx_age_quantiles_query(spark: SparkSession, tables: str) -> DataFrame:
    return approx_age_quantiles(read_table(spark, tables, "object_records"))


def approx_distinct_person_ids_query(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_person_ids(*_tables(spark, tables))


def age_statistics_by_gender_query(spark: SparkSession, tables: str) -> DataFrame:
    return age_statistics_by_gender(*_tables(spark, tables))


def people_per_bucket_query(spark: SparkSession, tables: str) -> DataFrame:
    return people_per_bucket(*_tables(spark, tables))


def duplicate_records_report_query(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_records_report(read_table(spark, tables, "object_records"))


def sample_records_query(spark: SparkSession, tables: str) -> DataFrame:
    return sample_records(read_table(spark, tables, "object_records"))


def object_version_diff_query(spark: SparkSession, tables: str) -> DataFrame:
    return object_version_diff(*_tables(spark, tables))


def csv_infer_schema_query(spark: SparkSession, tables: str) -> DataFrame:
    return csv_infer_schema(*_tables(spark, tables))


def object_quality_report_query(spark: SparkSession, tables: str) -> DataFrame:
    return object_quality_report(*_tables(spark, tables))


def null_token_profile_query(spark: SparkSession, tables: str) -> DataFrame:
    return null_token_profile(*_tables(spark, tables))


def gender_spelling_report_query(spark: SparkSession, tables: str) -> DataFrame:
    return gender_spelling_report(*_tables(spark, tables))


def conflicting_person_records_query(spark: SparkSession, tables: str) -> DataFrame:
    return conflicting_person_records(*_tables(spark, tables))


# Jobs with outputs: staging, routed tables, keyed tables, record linkage.

def ingest_all_landed_objects_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every current object's people rows staged as one directory, read back."""
    from landfall.session import scratch_path
    from landfall.sources.csv import read_staged, stage

    staging = scratch_path(spark, "ingest_all_landed_objects")
    stage(ingest_all_landed_objects(*_tables(spark, tables)), staging)
    return read_staged(
        spark, staging,
        schema="bucket string, object_key string, id string, name string, age string, gender string",
    )


def staging_roundtrip_check_query(spark: SparkSession, tables: str) -> DataFrame:
    """Round trip of every current object's people rows through staging CSV."""
    from landfall.plans.flows import roundtrip_check
    from landfall.session import scratch_path

    rows = ingest_all_landed_objects(*_tables(spark, tables))
    return roundtrip_check(spark, rows, scratch_path(spark, "staging_roundtrip_check"))


def record_validation_quarantine_query(spark: SparkSession, tables: str) -> DataFrame:
    """Records routed to a clean and a quarantine table; the status of every record read back."""
    from landfall.session import scratch_path

    work = scratch_path(spark, "record_validation_quarantine")
    route_records(validate_records(*_tables(spark, tables)), work)
    # Read from the base folder with a declared schema, as either table's folder is absent if it has no rows.
    routed = spark.read.schema("object_id bigint, record_no bigint, status string, route string").parquet(work)
    return routed.select("object_id", "record_no", F.when(F.col("route") == "clean", "valid").otherwise(
        F.col("status")).alias("status"))


PEOPLE_KEYED_DDL = ("id INT, name STRING, age INT, gender STRING, uploaded_at TIMESTAMP, "
                    "source_object_id BIGINT, source_record_no BIGINT")


def people_upsert_by_id_query(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records merged into a table keyed by id, later records winning."""
    from landfall.operators.keyed import KeyedTable
    from landfall.session import scratch_path

    objects, records = _tables(spark, tables)
    incoming = valid_people(objects, records).select(
        "id", "name", "age", "gender", "uploaded_at",
        F.col("object_id").alias("source_object_id"), F.col("record_no").alias("source_record_no"),
    )
    table = KeyedTable(spark, scratch_path(spark, "people_upsert_by_id"), PEOPLE_KEYED_DDL, "id",
                       ["uploaded_at", "source_object_id", "source_record_no"])
    table.merge(incoming)
    return table.read().drop("uploaded_at")


def people_history_scd2_query(spark: SparkSession, tables: str) -> DataFrame:
    """Versioned history per person id from valid records in upload order, kept as a persistent table.

    All objects are merged as one arrival batch; ``HistoryTable.merge`` takes
    later batches (one object or one day of uploads) the same way, closing
    open versions.
    """
    from landfall.operators.history import HistoryTable
    from landfall.session import scratch_path

    objects, records = _tables(spark, tables)
    v = valid_people(objects, records)
    table = HistoryTable(spark, scratch_path(spark, "people_history_scd2"), "id", ["name", "age", "gender"],
                         ["uploaded_at", "object_id", "record_no"], "uploaded_at")
    table.merge(v)
    return table.read().select("id", "version_no", "name", "age", "gender", "valid_from", "valid_to", "is_current")


def person_identity_clusters(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Raw people records grouped into persons, linked transitively by shared id or shared name.

    A record's id key is its id field as an integer (ASCII digits, 1 to
    2^31-1); its name key is the name lower-cased with spaces collapsed and
    trimmed, null spellings removed.  Records without either key are left
    out.  Returns object_id, record_no, cluster_id (the least record key of
    the cluster, as 'object_id:record_no') and cluster_records.
    """
    from landfall.operators.graph import connected_components

    r = records_by_name(objects, records).where(F.col("record_text") != "")
    idv = null_if_token(F.col("id"))
    namev = F.lower(F.trim(F.regexp_replace(null_if_token(F.col("name")), r"\s+", " ")))
    base = materialized(r.select(
        "object_id", "record_no",
        F.when(digits_in_range(F.coalesce(idv, F.lit("")), 1, 2147483647), idv.try_cast("int")).alias("id"),
        F.when(namev != "", namev).alias("name"),
    ).where("id is not null or name is not null"), "person-keys")

    # A name stands for the least id it occurs with, so persons are linked among ids, which are few and short.
    least = materialized(base.where("name is not null").groupBy("name").agg(F.min("id").alias("least")), "person-names")
    links = base.where("id is not null").join(least, "name", "left").select("id", F.coalesce("least", "id").alias("least"))
    labels = connected_components(links, "id", "least")
    of_name = least.join(labels.withColumnRenamed("id", "least"), "least", "left").select("name", F.col("label").alias("name_label"))
    placed = base.join(labels, "id", "left").join(of_name, "name", "left").select(
        "object_id", "record_no", F.coalesce("label", "name_label").alias("label"),
        F.when(F.coalesce("label", "name_label").isNull(), F.col("name")).alias("only_name"))
    placed = materialized(placed, "person-records")
    first = F.min(F.struct("object_id", "record_no"))
    clusters = placed.distinct().groupBy("label", "only_name").agg(first.alias("first"), F.count(F.lit(1)).alias("cluster_records"))
    same = placed["label"].eqNullSafe(clusters["label"]) & placed["only_name"].eqNullSafe(clusters["only_name"])
    return placed.join(clusters, same).select(
        "object_id", "record_no", F.format_string("%d:%d", "first.object_id", "first.record_no").alias("cluster_id"), "cluster_records")


def person_identity_clusters_query(spark: SparkSession, tables: str) -> DataFrame:
    return person_identity_clusters(*_tables(spark, tables))


# Expected-result SQL (DuckDB dialect, input tables as views).  Fields are split
# with the same rule as the reports: a quoted field with doubled quotes, or a
# run of non-commas.

_FIELDS = """list_transform(regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
    lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
              THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END)"""

_TYPED = f"""(SELECT object_id, record_no,
    CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN TRY_CAST(a[1] AS INTEGER) END AS id,
    nullif(a[2], '') AS name,
    CASE WHEN regexp_full_match(a[3], '[+-]?[0-9]+') THEN TRY_CAST(a[3] AS INTEGER) END AS age,
    nullif(a[4], '') AS gender
  FROM (SELECT object_id, record_no, {_FIELDS} AS a FROM object_records WHERE record_text <> ''))"""

DUPLICATE_TEXTS_SQL = """
SELECT record_text, count(*) AS copies, count(DISTINCT object_id) AS objects FROM object_records
WHERE record_text <> '' GROUP BY record_text HAVING count(*) >= 2
"""


# The people transform, one step at a time, over every record bound by position.

def filter_min_value_query(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records with age at least 25 (null ages dropped)."""
    from landfall.operators.transforms import keep_at_least

    typed = records_by_position(read_table(spark, tables, "object_records"))
    return keep_at_least(typed, "age").select("object_id", "record_no", *PEOPLE_COLUMNS)


def lowercase_column_query(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records with gender lower-cased in place (no trimming)."""
    from landfall.operators.transforms import lowercase

    typed = records_by_position(read_table(spark, tables, "object_records"))
    return lowercase(typed, "gender").select("object_id", "record_no", *PEOPLE_COLUMNS)


def band_column_query(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records of age at least 25 with age replaced by its band."""
    from landfall.operators.transforms import band, keep_at_least

    typed = records_by_position(read_table(spark, tables, "object_records"))
    return band(keep_at_least(typed, "age"), "age").select("object_id", "record_no", *PEOPLE_COLUMNS)


_TYPED_OUT = f"SELECT object_id, record_no, id, name, age, gender FROM {_TYPED}"
ADULT_RECORDS_SQL = _TYPED_OUT + " WHERE age >= 25"
BANDED_RECORDS_SQL = f"""SELECT object_id, record_no, id, name,
  CASE WHEN age < 35 THEN 'young' WHEN age < 50 THEN 'middle-aged' ELSE 'senior' END AS age, gender
FROM {_TYPED} WHERE age >= 25"""
