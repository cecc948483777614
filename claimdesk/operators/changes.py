"""Batch table changes that behave as if requests were applied one by one in seq order.

Each job returns one outcome per request, ``(seq, accepted, reason, id)``,
and the next version of the table it changes.  Most guards do not depend
on earlier requests and are column expressions or joins.  Where an earlier
accepted request can refuse a later one (two signups with one email, two
bulk approvals naming one claim), ``first_wins`` settles the conflicts in
rounds of joins instead of a sequential loop.  New keys continue from the
table's greatest key in seq order, numbered by the distributed
``with_position``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdesk.functions import rules as V
from claimdesk.functions.ordering import with_position
from claimdesk.functions.text import ci_ai, strip
from claimdesk.operators.claim_rules import BULK_APPROVE_NOTE
from claimdesk.operators.images import public_url, stored_name
from claimdesk.operators.validation import (image_reason, validate_item_patches, validate_items,
                                            validate_signups)
from claimdesk.sources.tables import SCHEMAS

OUTCOME = ["seq", "accepted", "reason", "id"]


def first_wins(requests: DataFrame, families: list[DataFrame]) -> DataFrame:
    """Settle which requests win when an earlier winner refuses later ones on a shared key.

    ``requests`` holds the candidate ``seq`` values; each frame of
    ``families`` holds (seq, k) rows, the keys a request claims within one
    key family; a null key conflicts with nothing.  Taken in seq order, a
    request wins unless an earlier winner shares a key with it.  Each round
    accepts every open request that is the first open holder of all its keys
    and refuses those that share a key with it, so the first open request is
    always decided and the rounds come to an end.  Only the keys of open
    requests are carried from round to round.  Returns (seq, won).
    """
    keys = reduce(DataFrame.unionByName, [
        f.select("seq", F.lit(i).alias("family"), F.col("k").cast("string").alias("k")) for i, f in enumerate(families)])
    seqs = requests.select("seq").distinct().checkpoint()
    open_ = keys.filter("k IS NOT NULL").join(seqs, "seq", "left_semi").distinct().checkpoint()
    decided = [seqs.join(open_, "seq", "left_anti").select("seq", F.lit(True).alias("won"))]
    while not open_.isEmpty():
        firsts = open_.groupBy("family", "k").agg(F.min("seq").alias("first"))
        marked = open_.join(firsts, ["family", "k"]).checkpoint()
        winners = marked.groupBy("seq").agg(F.max(F.col("first") < F.col("seq")).alias("late")).filter("NOT late").select("seq")
        lost = marked.filter("first < seq").join(winners.toDF("first"), "first", "left_semi").select("seq").distinct()
        out = (winners.withColumn("won", F.lit(True)).unionByName(lost.withColumn("won", F.lit(False)))).checkpoint()
        decided.append(out)
        open_ = open_.join(out, "seq", "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, decided)


def _new_keys(accepted: DataFrame, table: DataFrame) -> DataFrame:
    """(seq, id): the table's greatest key plus each row's 1-based rank by seq."""
    # Looked up at once: the outcomes and the next table both use the keys, and each would read the table again.
    top = table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ranked = with_position(accepted.select("seq"), [F.col("seq").asc()], "_rank")
    return ranked.select("seq", (F.lit(top).cast("bigint") + F.col("_rank")).alias("id"))


def append_with_defaults(lost_ids: DataFrame, new_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append every registration row with new increasing keys and default values.

    Returns (summary of the new rows, full new rows).  The table itself is not
    rewritten: its next version is the table plus the new rows.  No validation:
    an unparsable date is stored as NULL.
    """
    keyed = new_items.join(_new_keys(new_items, lost_ids), "seq")
    rows = keyed.select(
        "seq", "id", F.coalesce(F.col("id_type"), F.lit("student_id")).alias("id_type"),
        F.lit("available").alias("status"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), "student_id", "student_name",
        V.parse_ymd(F.col("found_date")).alias("found_date"), "found_location", "description",
        F.col("admin_id").alias("added_by"))
    item_cols = SCHEMAS["lost_ids"]
    appended = rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in item_cols.fields])
    return (rows.select("seq", "id", "id_type", "status", "created_at", "updated_at"),
            appended)


def register_students(students: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register signups as if one by one: invalid, duplicate (email or number), else accepted.

    Emails compare trimmed, ignoring case and accents; numbers compare
    trimmed and exactly.  Returns (outcomes, next students table).
    """
    checked = validate_signups(signups).select("seq", "valid")
    req = (signups.join(checked, "seq")
           .withColumn("_email", strip("email")).withColumn("_number", strip("student_id")))
    existing_e = students.select(ci_ai("email").alias("k"))
    existing_n = students.select(F.col("student_id").alias("k"))
    valid = req.filter("valid")
    clash = (valid.select("seq", ci_ai("_email").alias("k")).join(existing_e, "k", "left_semi")
             .select("seq").unionByName(
                 valid.select("seq", F.col("_number").alias("k")).join(existing_n, "k", "left_semi")
                 .select("seq")).distinct())
    # Stored once, so that settling the conflicts does not compare with all students again.
    candidates = valid.join(clash, "seq", "left_anti").select("seq", "_email", "_number").checkpoint()
    # Equal addresses are named by the first signup that has one: as plain text, case would tell them apart.
    emails = candidates.select("seq", ci_ai("_email").alias("email"))
    fam_e = emails.join(emails.groupBy("email").agg(F.min("seq").alias("k")), "email").select("seq", "k")
    fam_n = candidates.select("seq", F.col("_number").alias("k"))
    wins = first_wins(candidates, [fam_e, fam_n])
    accepted = wins.filter("won").select("seq")
    keys = _new_keys(accepted, students)
    outcomes = (req.select("seq", "valid").join(wins, "seq", "left").join(keys, "seq", "left")
                .select("seq", F.coalesce(F.col("won"), F.lit(False)).alias("accepted"),
                        F.when(~F.col("valid"), "invalid")
                        .when(~F.coalesce(F.col("won"), F.lit(False)), "duplicate").alias("reason"),
                        "id"))
    added = (req.join(keys, "seq").select(
        "id", F.col("_number").alias("student_id"), strip("firstName").alias("first_name"),
        strip("lastName").alias("last_name"), F.col("_email").alias("email"),
        strip("phone").alias("phone"), "password_hash", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at")))
    return outcomes, students.unionByName(added)


def _upload_columns(uploads: DataFrame) -> DataFrame:
    """Per upload seq: its image reason and the five image columns it would set."""
    return uploads.select(
        "seq", image_reason(F.col("mimetype"), F.col("size")).alias("_image_reason"),
        stored_name(F.col("path")).alias("image_filename"), F.col("path").alias("image_path"),
        public_url(stored_name(F.col("path"))).alias("image_url"),
        F.col("size").alias("image_size"), F.col("mimetype").alias("image_mimetype"))


def register_items(lost_ids: DataFrame, new_items: DataFrame, uploads: DataFrame,
                   admins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register found cards: invalid, constraint (unknown admin), else a new available item."""
    checked = validate_items(new_items).select("seq", "valid")
    known = admins.select(F.col("id").alias("admin_id"), F.lit(True).alias("_admin"))
    req = (new_items.join(checked, "seq").join(_upload_columns(uploads), "seq", "left")
           .join(known, "admin_id", "left"))
    reason = (F.when(~F.col("valid") | F.col("_image_reason").isNotNull(), "invalid")
              .when(F.col("_admin").isNull(), "constraint"))
    # Stored once: the keys, the outcomes and the new items all start from the checked requests.
    req = req.withColumn("reason", reason).checkpoint()
    keys = _new_keys(req.filter(F.col("reason").isNull()), lost_ids)
    outcomes = req.join(keys, "seq", "left").select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason", "id")
    added = req.join(keys, "seq").select(
        "id", "student_id", "student_name", "id_type", V.parse_ymd(F.col("found_date")).alias("found_date"),
        "found_location", F.when(F.col("description") != "", F.col("description")).alias("description"),
        "image_filename", "image_path", "image_url", "image_size", "image_mimetype",
        F.lit("available").alias("status"), F.col("admin_id").alias("added_by"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return outcomes, lost_ids.unionByName(added)


PATCH_FIELDS = ["student_id", "student_name", "id_type", "found_date", "found_location", "description"]
IMAGE_COLUMNS = ["image_filename", "image_path", "image_url", "image_size", "image_mimetype"]


def patch_items(lost_ids: DataFrame, item_patches: DataFrame,
                uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply item edits in seq order.

    Guards never depend on earlier patches (items are not created or
    deleted here), so outcomes are set-based; for each field the accepted
    patch with the greatest seq sets the final value (``max_by``).
    Returns (outcomes, next items table, released image filenames).
    """
    checked = validate_item_patches(item_patches).select("seq", "valid")
    ids = lost_ids.select("id", F.lit(True).alias("_exists"))
    present = F.array_compact(F.array(*[
        F.when(F.coalesce(F.map_contains_key("patch", F.lit(f)), F.lit(False)), F.lit(f))
        for f in PATCH_FIELDS]))
    req = (item_patches.join(checked, "seq").join(_upload_columns(uploads), "seq", "left")
           .join(ids, "id", "left").withColumn("_fields", present))
    has_upload = F.col("image_path").isNotNull()
    reason = (F.when(~F.col("valid") | F.col("_image_reason").isNotNull(), "invalid")
              .when(F.col("_exists").isNull(), "item_not_found")
              .when((F.size("_fields") == 0) & ~has_upload, "no_fields"))
    # Stored once: the outcomes, the next table and the released files all start from the checked requests.
    req = req.withColumn("reason", reason).checkpoint()
    outcomes = req.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "id")
    ok = req.filter(F.col("reason").isNull())

    def last(value: Column, given: Column) -> Column:
        return F.max_by(value, F.when(given, F.col("seq")))

    updates = ok.groupBy("id").agg(
        F.max_by("ts", "seq").alias("_ts"), last(F.struct(*IMAGE_COLUMNS), has_upload).alias("_img"),
        *[last(F.struct(F.col("patch")[f].alias("v")), F.array_contains("_fields", f)).alias(f"_new_{f}") for f in PATCH_FIELDS])
    upd = lost_ids.join(updates, "id", "left")
    projection = []
    for f in SCHEMAS["lost_ids"].fields:
        name = f.name
        if name in PATCH_FIELDS:
            new = F.col(f"_new_{name}.v")
            if name == "found_date":
                new = V.parse_ymd(new)
            projection.append(F.when(F.col(f"_new_{name}").isNotNull(), new)
                              .otherwise(F.col(name)).cast(f.dataType).alias(name))
        elif name in IMAGE_COLUMNS:
            projection.append(F.when(F.col("_img").isNotNull(), F.col(f"_img.{name}"))
                              .otherwise(F.col(name)).cast(f.dataType).alias(name))
        elif name == "updated_at":
            projection.append(F.coalesce(F.col("_ts"), F.col(name)).alias(name))
        else:
            projection.append(F.col(name))
    next_items = upd.select(*projection)

    chain = (ok.filter(has_upload).select("id", "seq", "image_filename")
             .join(lost_ids.select("id", F.col("image_filename").alias("_old")), "id")
             .withColumn("_prev", F.lag("image_filename").over(Window.partitionBy("id").orderBy("seq")))
             .select("id", "seq", F.when(F.col("_prev").isNull(), F.col("_old"))
                     .otherwise(F.col("_prev")).alias("image_filename")))
    released = chain.filter(F.col("image_filename").isNotNull())
    return outcomes, next_items, released


def bulk_approve(claims: DataFrame, bulk_approvals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Approve lists of pending claims, all or nothing per request, in seq order.

    Returns (outcomes with n_claims, next claims table).
    """
    too_long = F.coalesce(F.length("admin_notes") > V.MAX_NOTES, F.lit(False))
    req = bulk_approvals.withColumn(
        "_pre", F.when(F.col("claim_ids").isNull() | too_long, "invalid")
        .when(F.size("claim_ids") == 0, "empty")
        .when(F.size(F.array_distinct("claim_ids")) != F.size("claim_ids"), "not_all_pending"))
    pairs = (req.filter(F.col("_pre").isNull())
             .select("seq", F.explode("claim_ids").alias("k")))
    pending = claims.filter(F.col("status") == "pending").select(F.col("id").alias("k"))
    not_pending = pairs.filter(F.col("k").isNull()).select("seq").unionByName(
        pairs.join(pending, "k", "left_anti").select("seq")).distinct()
    candidates = req.filter(F.col("_pre").isNull()).select("seq").join(not_pending, "seq", "left_anti")
    fam = pairs.join(candidates, "seq", "left_semi")
    wins = first_wins(candidates, [fam])
    outcome = (req.join(wins, "seq", "left")
               .withColumn("reason", F.coalesce(
                   F.col("_pre"),
                   F.when(~F.coalesce(F.col("won"), F.lit(False)), F.lit("not_all_pending"))))
               .select("seq", F.col("reason").isNull().alias("accepted"), "reason",
                       F.when(F.col("reason").isNull(), F.size("claim_ids")).otherwise(0)
                       .cast("bigint").alias("n_claims")))
    approvals = (req.join(wins.filter("won"), "seq")
                 .select(F.explode("claim_ids").alias("id"), "admin_id", "ts",
                         F.when(F.length("admin_notes") > 0, F.col("admin_notes"))
                         .otherwise(F.lit(BULK_APPROVE_NOTE)).alias("_notes")))
    nxt = claims.join(approvals, "id", "left").select(
        *[F.when(F.col("ts").isNotNull(), F.lit("approved")).otherwise(F.col("status")).alias("status")
          if c == "status" else
          F.when(F.col("ts").isNotNull(), F.col("_notes")).otherwise(F.col("admin_notes")).alias(c)
          if c == "admin_notes" else
          F.when(F.col("ts").isNotNull(), F.col("admin_id")).otherwise(F.col("processed_by")).alias(c)
          if c == "processed_by" else
          F.when(F.col("ts").isNotNull(), F.col("ts")).otherwise(F.col("processed_at")).alias(c)
          if c == "processed_at" else F.col(c)
          for c in SCHEMAS["claims"].fieldNames()])
    return outcome, nxt


def keep_later_update(items: DataFrame, earlier: DataFrame, changed: DataFrame) -> DataFrame:
    """``items`` with the later update time where an earlier stage changed the item too.

    ``changed`` holds the keys (``id``) that the earlier stage set, ``earlier`` its table.
    """
    before = earlier.join(changed.select("id").distinct(), "id", "left_semi").select("id", F.col("updated_at").alias("_before"))
    return (items.join(before, "id", "left")
            .withColumn("updated_at", F.greatest("updated_at", "_before")).select(*items.columns))
