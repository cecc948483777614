"""Clean-up of the claims table, exports without personal data, and messages to students."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdesk.functions.timefn import SNAPSHOT_AS_OF, days_before, whole_hours
from claimdesk.operators.claim_rules import APPROVE_NOTE, COLLECT_NOTE


def split_old_claims(claims: DataFrame, lost_ids: DataFrame, as_of=SNAPSHOT_AS_OF,
                     keep_days: int = 365) -> tuple[DataFrame, DataFrame]:
    """(claims to archive with their ``archive_month``, claims that stay live).

    A rejected or collected claim is archived once its card was returned and it
    was finished more than ``keep_days`` days before ``as_of``.  Rejections on
    other cards stay, since they still bar the student from claiming the card.
    """
    finished = F.coalesce("collection_date", "processed_at")
    returned = lost_ids.filter(F.col("status") == "returned").select(F.col("id").alias("lost_id_id"))
    old = F.coalesce(F.col("status").isin("rejected", "collected") & (finished < days_before(as_of, keep_days)), F.lit(False))
    candidates = claims.filter(old)
    archived = candidates.join(returned, "lost_id_id", "left_semi")
    live = claims.filter(~old).unionByName(candidates.join(returned, "lost_id_id", "left_anti"))
    return (archived.select(*claims.columns, F.date_format(finished, "yyyy-MM").alias("archive_month")),
            live.select(*claims.columns))


def _code(secret: str, kind: str, key: str) -> Column:
    """A keyed hash; the kind keeps codes of students and cards apart."""
    inner = F.sha2(F.concat(F.lit(f"{secret}|{kind}|"), F.col(key).cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|"), inner), 256)


def _crowded(rows: DataFrame, keys: list[str], min_students: int) -> DataFrame:
    """Groups of ``keys`` with enough different claimants, with the keys renamed for a null-safe join."""
    return (rows.groupBy(*keys).agg(F.countDistinct("claimant_student_id").alias("n"))
            .filter(F.col("n") >= min_students).select(*[F.col(k).alias(f"g_{k}") for k in keys]))


def pseudonymised_claims(claims: DataFrame, lost_ids: DataFrame, students: DataFrame, secret: str,
                         min_students: int = 5) -> DataFrame:
    """Claims with coded students and cards, without groups of fewer than ``min_students`` students.

    A group shares month, card type and place.  Small groups first lose their
    place; those still small after that are left out.  The secret becomes part
    of the query plan, so event logs of the run need the same care as the secret.
    """
    keys = ["claim_month", "id_type", "found_location"]
    cards = lost_ids.select(F.col("id").alias("lost_id_id"), "id_type", "found_location")
    rows = (claims.join(cards, "lost_id_id")
            .join(students.select(F.col("id").alias("claimant_student_id")), "claimant_student_id", "left_semi")
            .withColumn("claim_month", F.date_format("claim_date", "yyyy-MM"))
            .withColumn("hours_to_decision", whole_hours("claim_date", "processed_at")))

    same_group = F.expr(" AND ".join(f"{k} <=> g_{k}" for k in keys))
    placed = _crowded(rows, keys, min_students).withColumn("placed", F.lit(True))
    rows = (rows.join(placed, same_group, "left")
            .withColumn("found_location", F.when(F.col("placed"), F.col("found_location")))
            .drop(*placed.columns))
    shown = _crowded(rows, keys, min_students)
    return (rows.join(shown, same_group, "left_semi")
            .select(*keys, "status", F.col("hours_to_decision").cast("bigint").alias("hours_to_decision"),
                    _code(secret, "student", "claimant_student_id").alias("student_code"),
                    _code(secret, "card", "lost_id_id").alias("card_code")))


DECISIONS = {"approve": "approved", "reject": "rejected", "collect": "collected"}


def student_updates(outcomes: DataFrame, commands: DataFrame, lost_ids: DataFrame, claims: DataFrame,
                    students: DataFrame) -> DataFrame:
    """One message per student and day with that day's decisions on the student's claims.

    ``outcomes`` are those of the replayed ``commands``.  A decision belongs to
    whoever made the claim it acts on: the last accepted submission of that
    claim before the decision, else the snapshot's claimant.
    """
    accepted = commands.dropDuplicates(["seq"]).join(outcomes.filter("accepted").select("seq"), "seq", "left_semi")
    people = students.select(F.col("id").alias("student_key"), "student_id", "email")
    submitted = (accepted.filter(F.col("action") == "submit").join(people, "student_id")
                 .select("lost_id_id", "claim_id", "student_key", F.col("seq").alias("since")))
    made = claims.select("lost_id_id", F.col("id").alias("claim_id"), F.col("claimant_student_id").alias("student_key"),
                         F.lit(-2 ** 63).cast("bigint").alias("since")).unionByName(submitted)
    a, note = F.col("action"), F.when(F.col("admin_notes") != "", F.col("admin_notes"))
    decided = accepted.filter(a.isin(*DECISIONS)).select(
        "seq", "ts", "lost_id_id", "claim_id",
        F.coalesce(*[F.when(a == k, F.lit(v)) for k, v in DECISIONS.items()]).alias("decision"),
        F.when(a == "approve", F.coalesce(note, F.lit(APPROVE_NOTE)))
        .when(a == "collect", F.coalesce(note, F.lit(COLLECT_NOTE))).otherwise(F.col("admin_notes")).alias("admin_notes"))
    owner = (decided.join(made, ["lost_id_id", "claim_id"]).filter("since < seq")
             .groupBy("seq").agg(F.max_by("student_key", "since").alias("student_key")))
    cards = lost_ids.select(F.col("id").alias("lost_id_id"), F.col("student_name").alias("card_name"))
    element = F.struct("claim_id", "decision", "card_name", "admin_notes")
    return (decided.join(owner, "seq").join(cards, "lost_id_id", "left").join(people.drop("student_id"), "student_key")
            .groupBy("student_key", F.to_date("ts").alias("date"), "email")
            .agg(F.array_sort(F.collect_list(F.struct("seq", element.alias("update")))).alias("sorted"))
            .select("student_key", "date", "email", F.col("sorted.update").alias("updates")))
