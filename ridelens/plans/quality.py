"""Data quality: rule checks, the clean rides table, audits, and the denormalised table.

The clean rides table holds one row per ride id: its current version
(latest ``ingested_at``), unless that version breaks a rule, in which case
the row is quarantined with the rules it breaks.

The store behind it only grows by whole loads: each load appends the versions
it brings as a new snapshot, which counts once its marker is written. Readers
take the latest version of each id over all snapshots. A load that dies
half-way leaves the stored rows as they were, and loading rows again changes
nothing. ``compact_clean_rides`` gathers the current versions in one snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides, latest_per_key
from ridelens.operators.relational import attach_salted, driver_home_income, hot_keys
from ridelens.sources import snapshots as snap
from ridelens.sources.schemas import RIDES

RIDE_COLUMNS = [f.name for f in RIDES.fields]
QUARANTINE = T.StructType(RIDES.fields + [T.StructField("broken_rules", T.ArrayType(T.StringType()))])

# Rule names, in the order they are reported.
RULES = (
    "null_cancelled",
    "bad_rating",
    "rating_on_cancelled",
    "missing_distance",
    "unknown_driver",
    "unknown_rider",
)


def _known(rows: DataFrame, key: str, dim: DataFrame, flag: str, hot_source: DataFrame) -> DataFrame:
    """Add boolean ``flag``: ``rows[key]`` names a row of ``dim`` (by ``id``).

    Keys with very many ``hot_source`` rows (the fleet account) are
    salted across tasks, so no single task receives a third of the rows.
    """
    ids = dim.select("id").distinct().withColumn(flag, F.lit(True))
    joined = attach_salted(rows, ids, key, "id", [flag], hot_keys(hot_source, key), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def with_rule_checks(
    rows: DataFrame, drivers: DataFrame, riders: DataFrame, full: bool = True, hot_source: DataFrame | None = None
) -> DataFrame:
    """Add ``broken_rules``: the names of the rules a rides row breaks (empty if none).

    ``full`` includes the two consistency rules (a rating on a cancelled ride,
    a completed ride without a distance) that flag rows without quarantining.
    ``hot_source`` is the table whose key counts decide which drivers and
    riders are hot (by default ``rows``; pass the stored rides when ``rows``
    is derived from them, to avoid evaluating the derivation twice).
    """
    src = rows if hot_source is None else hot_source
    checked = _known(_known(rows, "driver_id", drivers, "__driver_ok", src), "rider_id", riders, "__rider_ok", src)
    c, r = F.col("cancelled"), F.col("star_rating")
    rules = [
        F.when(c.isNull(), F.lit("null_cancelled")),
        F.when(r.isNotNull() & ~r.between(1, 5), F.lit("bad_rating")),
    ]
    if full:
        rules += [
            F.when((c == 1) & r.isNotNull(), F.lit("rating_on_cancelled")),
            F.when((c == 0) & F.col("distance").isNull(), F.lit("missing_distance")),
        ]
    rules += [
        F.when(~F.col("__driver_ok"), F.lit("unknown_driver")),
        F.when(~F.col("__rider_ok"), F.lit("unknown_rider")),
    ]
    return checked.withColumn("broken_rules", F.array_compact(F.array(*rules))).drop("__driver_ok", "__rider_ok")


def validate_rides(rides: DataFrame, drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """One row per (id, ingested_at, rule) for every rule a rides row breaks.

    Exact copies give one row. Checking every stored row (not only current
    ones) shows where bad data enters.
    """
    # Copies are identical, so deduplicate first (map-side): a flood of copies
    # of one row then crosses the joins as a single row.
    rows = rides.select("id", "ingested_at", "driver_id", "rider_id", "cancelled", "star_rating", "distance").distinct()
    checked = with_rule_checks(rows, drivers, riders, hot_source=rides)
    return checked.select("id", "ingested_at", F.explode("broken_rules").alias("rule")).distinct()


VALIDATE_RIDES_SQL = """
WITH checked AS (
  SELECT id, ingested_at, [
    CASE WHEN cancelled IS NULL THEN 'null_cancelled' END,
    CASE WHEN star_rating IS NOT NULL AND star_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
    CASE WHEN cancelled = 1 AND star_rating IS NOT NULL THEN 'rating_on_cancelled' END,
    CASE WHEN cancelled = 0 AND distance IS NULL THEN 'missing_distance' END,
    CASE WHEN driver_id NOT IN (SELECT id FROM drivers) THEN 'unknown_driver' END,
    CASE WHEN rider_id NOT IN (SELECT id FROM riders) THEN 'unknown_rider' END
  ] AS rules
  FROM rides
)
SELECT DISTINCT id, ingested_at, rule FROM (SELECT id, ingested_at, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
"""

# --------------------------------------------------------------------------
# Clean rides


@dataclass
class CleanRides:
    """The two outputs of a clean-rides build."""

    clean: DataFrame
    quarantine: DataFrame


def quarantine_rules(
    current: DataFrame, drivers: DataFrame, riders: DataFrame, hot_source: DataFrame | None = None
) -> DataFrame:
    """Current versions with ``broken_rules`` limited to the rules that quarantine a ride:
    null cancelled flag, rating outside 1-5, unknown driver, unknown rider."""
    return with_rule_checks(current, drivers, riders, full=False, hot_source=hot_source)


def clean_rides(rides: DataFrame, drivers: DataFrame, riders: DataFrame) -> CleanRides:
    """Split current rides into the clean table and the quarantine (with their rules)."""
    checked = quarantine_rules(current_rides(rides), drivers, riders, hot_source=rides)
    ok = F.size("broken_rules") == 0
    return CleanRides(
        clean=checked.where(ok).select(*RIDE_COLUMNS),
        quarantine=checked.where(~ok).select(*RIDE_COLUMNS, "broken_rules"),
    )


CLEAN_RIDES_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT * FROM current_rides
WHERE cancelled IS NOT NULL
  AND (star_rating IS NULL OR star_rating BETWEEN 1 AND 5)
  AND driver_id IN (SELECT id FROM drivers)
  AND rider_id IN (SELECT id FROM riders)
"""
)


#: Rows of the clean rides store: versions with the rules they break, and the load that brought them.
STORE = T.StructType(QUARANTINE.fields + [T.StructField("snapshot", T.LongType())])
#: Marks a snapshot that holds all current versions, so that readers skip older ones.
WHOLE = "_WHOLE"


def merge_clean_rides(spark: SparkSession, new_rows: DataFrame, drivers: DataFrame, riders: DataFrame, store: str) -> None:
    """Upsert rides rows into the clean rides store by id.

    Writes the latest version of each ride among ``new_rows`` and nothing else, so a load
    costs what it brings. A correction may change any column, the ride's start included.
    Rules are checked against the given drivers and riders; loading a version again checks
    it anew. One load at a time may write to a store; reads may run meanwhile.
    """
    checked = quarantine_rules(current_rides(new_rows.select(*RIDE_COLUMNS)), drivers, riders, hot_source=new_rows)
    number = snap.next_number(spark, store)
    checked.select(*RIDE_COLUMNS, "broken_rules").write.parquet(snap.snapshot_path(store, number))
    snap.commit(spark, store, number)


def compact_clean_rides(spark: SparkSession, store: str) -> None:
    """Write all current versions as one snapshot; later reads start there.

    Older snapshots stay for readers that still use them. Their owner may delete them.
    """
    current = read_store(spark, store)
    number = snap.next_number(spark, store)
    path = snap.snapshot_path(store, number)
    current.write.parquet(path)
    snap.touch(spark, f"{path}/{WHOLE}")
    snap.commit(spark, store, number)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Every current version in the clean rides store, with its ``broken_rules``."""
    paths = []
    for _, path, committed in reversed(snap.list_snapshots(spark, store)):
        if committed:
            paths.append(path)
            if snap.exists(spark, f"{path}/{WHOLE}"):
                break
    if not paths:
        raise FileNotFoundError(f"no clean rides store at {store}")
    versions = spark.read.schema(STORE).option("basePath", store).parquet(*paths)
    # Of equal versions the one loaded last counts: its rules were checked last.
    ordered = versions.withColumn("__order", F.struct("ingested_at", "snapshot"))
    return latest_per_key(ordered, "id", "__order").select(*RIDE_COLUMNS, "broken_rules")


def read_clean_rides(spark: SparkSession, store: str) -> DataFrame:
    """The clean rides table: current versions that break no rule."""
    return read_store(spark, store).where(F.size("broken_rules") == 0).select(*RIDE_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined current versions with the rules they break."""
    return read_store(spark, store).where(F.size("broken_rules") > 0)


# --------------------------------------------------------------------------
# Audits


def duplicate_ride_audit(rides: DataFrame) -> DataFrame:
    """Ride ids stored more than once: copies, distinct versions, whether the rating changed.

    Rows are counted per version first and versions per ride then, both with map-side
    combining and a few numbers per group, so neither a flood of copies nor the many
    rides stored once cost more than that.
    """
    rating = F.col("star_rating")
    versions = rides.groupBy("id", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count(rating).alias("rated"), F.min(rating).alias("low"), F.max(rating).alias("high")
    )
    out = versions.groupBy("id").agg(
        F.sum("rows").cast("bigint").alias("copies"),
        F.count("ingested_at").alias("versions"),
        F.sum("rated").alias("rated"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("ingested_at").alias("latest_ingested_at"),
    )
    changed = F.col("rated").between(1, F.col("copies") - 1) | F.coalesce(F.col("low") < F.col("high"), F.lit(False))
    return out.where(F.col("copies") > 1).select("id", "copies", "versions", changed.alias("rating_changed"), "latest_ingested_at")


DUPLICATE_RIDE_AUDIT_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions,
       count(DISTINCT star_rating) + max(CASE WHEN star_rating IS NULL THEN 1 ELSE 0 END) > 1 AS rating_changed,
       max(ingested_at) AS latest_ingested_at
FROM rides GROUP BY id HAVING count(*) > 1
"""

# White space only: spaces, tabs and line breaks.
_BLANK = r"^[ \t\r\n]*$"


def column_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): row count, nulls, and empty or blank strings.

    One aggregate pass per table (all columns at once), then the one-row
    result is unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n::{f.name}"))
            blank = F.count_if(c.rlike(_BLANK)) if f.dataType.simpleString() == "string" else F.lit(0).cast("bigint")
            aggs.append(blank.alias(f"e::{f.name}"))
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.col(f"`n::{f.name}`").alias("nulls"),
                            F.col(f"`e::{f.name}`").alias("empty_strings"),
                        )
                        for f in df.schema.fields
                    ]
                )
            ).alias("c"),
        )
        parts.append(stacked.select("table_name", "c.column_name", "rows", "c.nulls", "c.empty_strings"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_audit_sql(schemas: dict[str, list[tuple[str, str]]]) -> str:
    """SQL for the null audit, given each table's (column, type) list."""
    selects = []
    for table, cols in schemas.items():
        for col, typ in cols:
            empty = f"coalesce(count_if(regexp_matches(\"{col}\", '^[ \\t\\r\\n]*$')), 0)" if typ == "string" else "0"
            selects.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(coalesce(count_if(\"{col}\" IS NULL), 0) AS BIGINT) AS nulls, CAST({empty} AS BIGINT) AS empty_strings FROM {table}"
            )
    return "\nUNION ALL\n".join(selects)


def _column_shapes() -> dict[str, list[tuple[str, str]]]:
    from ridelens.sources.schemas import SCHEMAS

    return {t: [(f.name, f.dataType.simpleString()) for f in s.fields] for t, s in SCHEMAS.items()}


COLUMN_NULL_AUDIT_SQL = column_null_audit_sql(_column_shapes())

# Relations between the source tables: (name, table, column, target table, target column).
RELATIONS = (
    ("rides.driver_id", "rides", "driver_id", "drivers", "id"),
    ("rides.rider_id", "rides", "rider_id", "riders", "id"),
    ("ride_reviews.ride_id", "ride_reviews", "ride_id", "rides", "id"),
    ("drivers.home_block", "drivers", "home_block", "demographics", "block_group"),
    ("riders.home_block", "riders", "home_block", "demographics", "block_group"),
)


def referential_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: rows with a reference, rows whose reference matches nothing, distinct such values.

    Each referencing column is first reduced to (value, rows) with a
    map-side-combined aggregate, so a hot value (the fleet account) is one
    row before it meets the target keys.
    """
    parts = []
    for name, table, column, target, target_col in RELATIONS:
        refs = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
            F.count(F.lit(1)).alias("n")
        )
        keys = tables[target].select(F.col(target_col).alias("k")).distinct().withColumn("hit", F.lit(True))
        joined = refs.join(keys, refs["v"] == keys["k"], "left")
        miss = F.col("hit").isNull()
        parts.append(
            joined.agg(
                F.lit(name).alias("relation"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(miss, F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
                F.count_if(miss).alias("unmatched_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(count_if({column} NOT IN (SELECT {tcol} FROM {target} WHERE {tcol} IS NOT NULL)), 0) AS BIGINT) AS unmatched_rows,
       CAST(count(DISTINCT CASE WHEN {column} NOT IN (SELECT {tcol} FROM {target} WHERE {tcol} IS NOT NULL) THEN {column} END) AS BIGINT) AS unmatched_values
FROM {table} WHERE {column} IS NOT NULL"""
    for name, table, column, target, tcol in RELATIONS
)

# --------------------------------------------------------------------------
# Denormalised ride table


def review_per_ride(reviews: DataFrame) -> DataFrame:
    """One row per reviewed ride id with one of its texts (the smallest, for repeatability)."""
    return reviews.groupBy("ride_id").agg(F.min("review").alias("review"))


def build_joined_all(
    rides: DataFrame, drivers: DataFrame, riders: DataFrame, reviews: DataFrame, demographics: DataFrame
) -> DataFrame:
    """One row per current ride with a known driver: ride, vehicle, driver, rider and review columns.

    Plan: current rides are partitioned by ride id after deduplication, and
    the per-ride review table is aggregated by ride id, so that join adds no
    exchange of the rides. Drivers and riders with very many rides
    (the fleet account) are salted over many tasks (``attach_salted``); the
    planner picks the join (broadcast when measured small, else sort-merge).
    """
    cur = current_rides(rides).select(
        "id", "driver_id", "rider_id", "date_time", "service", "distance", "duration", "cancelled", "star_rating"
    )
    per_ride = review_per_ride(reviews)
    with_review = cur.join(per_ride, cur["id"] == per_ride["ride_id"], "left").select(
        *cur.columns, F.col("ride_id").isNotNull().alias("reviewed"), "review"
    )
    d = driver_home_income(
        drivers.select(
            F.col("id").alias("__driver"),
            "vehicle_make",
            "vehicle_model",
            "vehicle_year",
            "vehicle_color",
            F.col("birth_date").alias("driver_birth_date"),
            F.col("sex").alias("driver_sex"),
            "home_block",
        ),
        demographics,
    ).drop("home_block")
    s = riders.select(F.col("id").alias("__rider"), F.col("student").alias("rider_student"), F.col("sex").alias("rider_sex"))
    driver_cols = [c for c in d.columns if c != "__driver"]
    rider_cols = ["rider_student", "rider_sex"]
    joined = attach_salted(with_review, d, "driver_id", "__driver", driver_cols, hot_keys(rides, "driver_id"))
    joined = attach_salted(joined, s, "rider_id", "__rider", rider_cols, hot_keys(rides, "rider_id"), "left")
    return joined.select(
        "id",
        "driver_id",
        "rider_id",
        "date_time",
        "service",
        "distance",
        "duration",
        "cancelled",
        "star_rating",
        "vehicle_make",
        "vehicle_model",
        "vehicle_year",
        "vehicle_color",
        "driver_birth_date",
        "driver_sex",
        "driver_median_income",
        "rider_student",
        "rider_sex",
        "reviewed",
        "review",
    )


BUILD_JOINED_ALL_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """,
per_ride AS (SELECT ride_id, min(review) AS review FROM ride_reviews GROUP BY ride_id)
SELECT c.id, c.driver_id, c.rider_id, c.date_time, c.service, c.distance, c.duration, c.cancelled, c.star_rating,
       d.vehicle_make, d.vehicle_model, d.vehicle_year, d.vehicle_color, d.birth_date AS driver_birth_date,
       d.sex AS driver_sex, g.median_income AS driver_median_income,
       s.student AS rider_student, s.sex AS rider_sex,
       p.ride_id IS NOT NULL AS reviewed, p.review
FROM current_rides c
JOIN drivers d ON d.id = c.driver_id
LEFT JOIN demographics g ON g.block_group = d.home_block
LEFT JOIN riders s ON s.id = c.rider_id
LEFT JOIN per_ride p ON p.ride_id = c.id
"""
)
