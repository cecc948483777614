"""Declared schemas of the desk's tables and typed reading.

The four snapshot tables (``admins``, ``students``, ``lost_ids``, ``claims``)
and the request tables are stored as Parquet, one folder or file per table
under a tables folder (``<tables_dir>/<name>.parquet``).  Every reader checks
the stored column types against the declared schema and fails on a mismatch
instead of casting silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "admins": _schema(
        ("id", LONG), ("username", STRING), ("email", STRING),
        ("password_hash", STRING), ("full_name", STRING), ("role", STRING),
        ("created_at", TS), ("updated_at", TS)),
    "students": _schema(
        ("id", LONG), ("student_id", STRING), ("first_name", STRING),
        ("last_name", STRING), ("email", STRING), ("phone", STRING),
        ("password_hash", STRING), ("created_at", TS), ("updated_at", TS)),
    "lost_ids": _schema(
        ("id", LONG), ("student_id", STRING), ("student_name", STRING),
        ("id_type", STRING), ("found_date", DATE), ("found_location", STRING),
        ("description", STRING), ("image_filename", STRING),
        ("image_path", STRING), ("image_url", STRING), ("image_size", LONG),
        ("image_mimetype", STRING), ("status", STRING), ("added_by", LONG),
        ("created_at", TS), ("updated_at", TS)),
    "claims": _schema(
        ("id", LONG), ("lost_id_id", LONG), ("claimant_student_id", LONG),
        ("claim_date", TS), ("verification_details", STRING),
        ("status", STRING), ("admin_notes", STRING), ("processed_by", LONG),
        ("processed_at", TS), ("collection_date", TS)),
    "commands": _schema(
        ("seq", LONG), ("ts", TS), ("action", STRING), ("lost_id_id", LONG),
        ("claim_id", LONG), ("student_id", STRING), ("admin_id", LONG),
        ("verification_details", STRING), ("admin_notes", STRING)),
    "signups": _schema(
        ("seq", LONG), ("ts", TS), ("student_id", STRING),
        ("firstName", STRING), ("lastName", STRING), ("email", STRING),
        ("phone", STRING), ("password_length", INT),
        ("password_hash", STRING)),
    "new_items": _schema(
        ("seq", LONG), ("ts", TS), ("admin_id", LONG), ("student_id", STRING),
        ("student_name", STRING), ("id_type", STRING), ("found_date", STRING),
        ("found_location", STRING), ("description", STRING)),
    "item_patches": _schema(
        ("seq", LONG), ("ts", TS), ("id", LONG),
        ("patch", T.MapType(STRING, STRING, True))),
    "uploads": _schema(
        ("seq", LONG), ("ts", TS), ("path", STRING), ("original_name", STRING),
        ("mimetype", STRING), ("size", LONG)),
    "bulk_approvals": _schema(
        ("seq", LONG), ("ts", TS), ("admin_id", LONG),
        ("claim_ids", T.ArrayType(LONG, True)), ("admin_notes", STRING)),
    "request_log": _schema(("seq", LONG), ("ts", TS), ("client", STRING)),
    "stored_files": _schema(
        ("path", STRING), ("length", LONG), ("modification_time", TS)),
}

SNAPSHOT_TABLES = ("admins", "students", "lost_ids", "claims")

# Allowed values of the enumerated columns, in declaration order (the order
# a sort on the column follows).
ADMIN_ROLES = ("admin", "super_admin")
ID_TYPES = ("student_id", "government_issued", "other")
ITEM_STATUSES = ("available", "claimed", "returned")
CLAIM_STATUSES = ("pending", "approved", "rejected", "collected")


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True)
                             for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType),
                         _strip_nullability(dt.valueType), True)
    return dt


def check_schema(name: str, found: T.StructType,
                 declared: T.StructType | None = None) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    declared = declared or SCHEMAS[name]
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != _strip_nullability(field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared column names, order and types.

    Only the Parquet footer is consulted for the check; the scan itself is
    lazy, so column pruning and filter pushdown still reach the files.  The
    desk's days and months are UTC, so the session time zone is set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(name, df.schema)
    return df.select(*[f.name for f in SCHEMAS[name].fields])


@dataclass(frozen=True)
class Snapshot:
    """The four snapshot tables as DataFrames."""

    admins: DataFrame
    students: DataFrame
    lost_ids: DataFrame
    claims: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Snapshot":
        return cls(*(read_table(spark, tables_dir, n) for n in SNAPSHOT_TABLES))


def load_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read the snapshot tables with their declared schemas and store them typed.

    Values are kept as they are.  Returns one row per table with its row
    count, counted from the stored copy.
    """
    from pyspark.sql import functions as F

    counts = []
    for name in SNAPSHOT_TABLES:
        target = table_path(out_dir, name)
        read_table(spark, tables_dir, name).write.mode("errorifexists").parquet(target)
        stored = spark.read.parquet(target)
        check_schema(name, stored.schema)
        counts.append(stored.groupBy().agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table"), "row_count"))
    out = counts[0]
    for extra in counts[1:]:
        out = out.unionByName(extra)
    return out
