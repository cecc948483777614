"""Request validators, run as table scans.

Each validator adds ``valid`` and, where the requests carry fields, the
list of failed rules, built with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdesk.functions import rules as V
from claimdesk.functions.text import strip

ITEM_FIELDS = ["student_id", "student_name", "id_type", "found_date", "found_location"]


def _result(df: DataFrame, checks) -> DataFrame:
    fields, errors = V.error_list(checks)
    return df.select("seq", (F.size(fields) == 0).alias("valid"), fields.alias("error_fields"),
                     errors.alias("errors"))


def validate_signups(signups: DataFrame) -> DataFrame:
    """Every failed signup rule, two rules per field, in field order.

    All fields but the password are trimmed; NULL counts as empty.
    """
    t = {c: V.empty_if_null(strip(F.col(c))) for c in
         ["student_id", "firstName", "lastName", "email", "phone"]}
    pw = F.coalesce(F.col("password_length"), F.lit(0))
    checks = [rule for name, pattern, what in (
        ("student_id", V.DIGITS_10, "10 or more digits"), ("firstName", V.ASCII_LETTERS, "letters A-Z"),
        ("lastName", V.ASCII_LETTERS, "letters A-Z"), ("email", V.EMAIL, "name@domain"),
        ("phone", V.DIGITS_10, "10 or more digits"))
        for rule in ((name, ~V.non_empty(t[name]), f"{name}: empty"),
                     (name, ~V.matches(t[name], pattern), f"{name}: expected {what}"))]
    checks += [("password", ~(pw >= least), f"password: fewer than {least} characters") for least in (1, 8)]
    return _result(signups, checks)


def _item_rule(field: str, value: Column) -> tuple[str, Column, str]:
    if field == "id_type":
        return (field, ~F.coalesce(value.isin(*V.ID_TYPES), F.lit(False)),
                "ID type must be student_id, government_issued or other")
    if field == "found_date":
        return (field, ~V.valid_ymd(value), "Found date must be a valid date")
    return (field, ~V.non_empty(value), f"{field} is required")


def validate_items(new_items: DataFrame) -> DataFrame:
    """One rule per registration field, no trimming; NULL counts as empty."""
    return _result(new_items, [_item_rule(f, F.col(f)) for f in ITEM_FIELDS])


def validate_item_patches(item_patches: DataFrame) -> DataFrame:
    """Registration rules applied only to the fields present in each patch."""
    checks = []
    for f in ITEM_FIELDS:
        present = F.coalesce(F.map_contains_key("patch", F.lit(f)), F.lit(False))
        name, failed, msg = _item_rule(f, F.col("patch").getItem(f))
        checks.append((name, present & failed, msg))
    return _result(item_patches, checks)


def notes_ok(action: Column, notes: Column) -> Column:
    """Notes rule of a decision: required for a rejection, otherwise at most 1,000 characters."""
    too_long = F.coalesce(F.length(notes) > V.MAX_NOTES, F.lit(False))
    missing = F.coalesce(F.length(notes) == 0, F.lit(True))
    return F.when(action == "reject", ~missing).otherwise(~too_long)


def validate_decisions(commands: DataFrame, bulk_approvals: DataFrame) -> DataFrame:
    """Decision requests: approve/reject/collect commands and bulk approvals."""
    single = (commands.filter(F.col("action").isin("approve", "reject", "collect"))
              .dropDuplicates(["seq"])
              .select("seq", F.lit("command").alias("source"), "action",
                      notes_ok(F.col("action"), F.col("admin_notes")).alias("valid")))
    bulk = bulk_approvals.select(
        "seq", F.lit("bulk").alias("source"), F.lit("bulk_approve").alias("action"),
        (notes_ok(F.lit("bulk_approve"), F.col("admin_notes")) & F.col("claim_ids").isNotNull())
        .alias("valid"))
    return single.unionByName(bulk)


def claim_request_ok(lost_id_id: Column, details: Column) -> Column:
    """An item key other than 0, and proof text of at least 10 UTF-16 units."""
    return (F.coalesce(lost_id_id != 0, F.lit(False))
            & F.coalesce(V.utf16_units(details) >= V.MIN_DETAILS_UNITS, F.lit(False)))


def validate_claims(commands: DataFrame) -> DataFrame:
    """Claim submissions: item key given and proof text long enough."""
    return (commands.filter(F.col("action") == "submit").dropDuplicates(["seq"])
            .select("seq", claim_request_ok(F.col("lost_id_id"), F.col("verification_details"))
                    .alias("valid"),
                    V.utf16_units(F.col("verification_details")).alias("details_units")))


def image_reason(mimetype: Column, size: Column) -> Column:
    """'type' for a type not allowed, else 'size' above 5 MiB, else NULL."""
    return (F.when(~F.coalesce(mimetype.isin(*V.IMAGE_TYPES), F.lit(False)), F.lit("type"))
            .when(F.coalesce(size > V.MAX_IMAGE_BYTES, F.lit(False)), F.lit("size")))


def validate_images(uploads: DataFrame) -> DataFrame:
    """Uploaded files: allowed image type, at most 5 MiB (exactly 5 MiB passes)."""
    reason = image_reason(F.col("mimetype"), F.col("size"))
    return uploads.select("seq", reason.isNull().alias("valid"), reason.alias("reason"))
