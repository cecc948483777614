"""Stored image files: manifest and reconciliation against the cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stored_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def public_url(name: Column) -> Column:
    return F.concat(F.lit("/uploads/"), name)


def image_manifest(stored_files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Stored files with stored name, size, time and URL, plus the declared upload metadata.

    Uploads are matched by exact path; files without an upload keep NULL
    metadata.  Declared size and listed length are both kept.
    """
    declared = (uploads.groupBy("path")
                .agg(F.min_by(F.struct("seq", "original_name", "mimetype", "size"), F.col("seq"))
                     .alias("u"))
                .select("path", "u.*"))
    return (stored_files.join(declared, "path", "left")
            .select("path", stored_name(F.col("path")).alias("stored_name"), "length",
                    "modification_time", public_url(stored_name(F.col("path"))).alias("url"),
                    "seq", "original_name", "mimetype", "size"))


def image_reconcile(lost_ids: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Each file name labelled ok (file and card), missing (cards only) or orphan (file only)."""
    files = (stored_files.groupBy(stored_name(F.col("path")).alias("filename"))
             .agg(F.count("*").alias("n_files")))
    cards = (lost_ids.filter(F.col("image_filename").isNotNull())
             .groupBy(F.col("image_filename").alias("filename")).agg(F.count("*").alias("n_items")))
    both = files.join(cards, "filename", "full")
    n_items = F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint")
    n_files = F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint")
    state = F.when((n_items > 0) & (n_files > 0), "ok").when(n_items > 0, "missing").otherwise("orphan")
    return both.select("filename", state.alias("state"), n_items.alias("n_items"),
                       n_files.alias("n_files"))


def unneeded_files(stored_files: DataFrame, final_cards: DataFrame, cards: DataFrame, uploads: DataFrame) -> DataFrame:
    """Stored files that none of the final cards names, with why each is there; nothing is deleted.

    ``cards`` are the cards as they were before the requests. A file that one of
    them named was released since; one that a request brought belongs to a
    refused request or to a card changed again; the rest are unknown.
    """
    def names(table: DataFrame, found: str | None = None) -> DataFrame:
        kept = table.filter("image_filename IS NOT NULL").select(F.col("image_filename").alias("name")).distinct()
        return kept.withColumn(found, F.lit(True)) if found else kept

    unused = stored_files.withColumn("name", stored_name(F.col("path"))).join(names(final_cards), "name", "left_anti")
    brought = uploads.filter("path IS NOT NULL").select("path").distinct().withColumn("_brought", F.lit(True))
    reason = F.when(F.col("_named"), "released").when(F.col("_brought"), "unused_upload").otherwise("unknown")
    return (unused.join(names(cards, "_named"), "name", "left").join(brought, "path", "left")
            .select("path", "length", "modification_time", reason.alias("reason")))


IMAGE_MANIFEST_SQL = """
WITH u AS (SELECT path, arg_min(seq, seq) AS seq, arg_min(original_name, seq) AS original_name,
                  arg_min(mimetype, seq) AS mimetype, arg_min(size, seq) AS size
           FROM uploads GROUP BY path)
SELECT f.path, regexp_extract(f.path, '[^/]*$') AS stored_name, f.length, f.modification_time,
       '/uploads/' || regexp_extract(f.path, '[^/]*$') AS url, u.seq, u.original_name, u.mimetype,
       u.size
FROM stored_files f LEFT JOIN u ON u.path = f.path
"""

IMAGE_RECONCILE_SQL = """
WITH f AS (SELECT regexp_extract(path, '[^/]*$') AS filename, count(*) AS n_files
           FROM stored_files GROUP BY 1),
c AS (SELECT image_filename AS filename, count(*) AS n_items FROM lost_ids
      WHERE image_filename IS NOT NULL GROUP BY 1)
SELECT coalesce(f.filename, c.filename) AS filename,
       CASE WHEN c.n_items > 0 AND f.n_files > 0 THEN 'ok' WHEN c.n_items > 0 THEN 'missing'
            ELSE 'orphan' END AS state,
       coalesce(c.n_items, 0) AS n_items, coalesce(f.n_files, 0) AS n_files
FROM f FULL JOIN c ON f.filename = c.filename
"""
