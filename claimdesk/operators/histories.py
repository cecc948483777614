"""What past claims tell: card statuses over time, groups of students, and the chance of approval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdesk.functions.text import strip


def card_status_history(lost_ids: DataFrame, claims: DataFrame) -> DataFrame:
    """Every status each card has had and when, told from its claims rather than its stored status.

    From its registration on, a card is returned once a claim on it was
    collected, else claimed while a claim is open, else available. A rejected
    claim is open until the decision, all others for good. Periods follow each
    other without gaps; the last one has no end. Cards without created_at have
    no row.
    """
    cards = lost_ids.filter("created_at IS NOT NULL").select(F.col("id").alias("lost_id_id"), "created_at")
    ends = F.when(F.col("status") == "rejected", F.col("processed_at"))
    opened = (claims.filter("status IS NOT NULL AND claim_date IS NOT NULL AND (status <> 'rejected' OR processed_at > claim_date)")
              .select("lost_id_id", F.explode(F.array(F.struct(F.col("claim_date").alias("at"), F.lit(1).alias("step")),
                                                      F.struct(ends.alias("at"), F.lit(-1).alias("step")))).alias("e"))
              .select("lost_id_id", "e.at", "e.step").filter("at IS NOT NULL"))
    returned = (claims.filter("status = 'collected' AND collection_date IS NOT NULL")
                .groupBy("lost_id_id").agg(F.min("collection_date").alias("returned")))
    born = cards.join(returned, "lost_id_id", "left").withColumn(
        "returned", F.when(F.col("returned").isNotNull(), F.greatest("returned", "created_at")))
    steps = (opened.join(born, "lost_id_id").select("lost_id_id", F.greatest("at", "created_at").alias("at"), "step", "returned")
             .unionByName(born.select("lost_id_id", F.col("created_at").alias("at"), F.lit(0).alias("step"), "returned"))
             .filter("returned IS NULL OR at < returned")
             .groupBy("lost_id_id", "at").agg(F.sum("step").alias("step")))
    in_time = Window.partitionBy("lost_id_id").orderBy("valid_from")
    statuses = (steps.withColumnRenamed("at", "valid_from").withColumn("open", F.sum("step").over(in_time))
                .select("lost_id_id", F.when(F.col("open") > 0, "claimed").otherwise("available").alias("status"), "valid_from")
                .unionByName(born.filter("returned IS NOT NULL").select(
                    "lost_id_id", F.lit("returned").alias("status"), F.col("returned").alias("valid_from"))))
    changes = statuses.withColumn("before", F.lag("status").over(in_time)).filter("before IS NULL OR before <> status")
    return changes.select("lost_id_id", "status", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def _smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, ring) for links (a, b) that hold both directions: the smallest node reachable from each."""
    rings = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("ring")).checkpoint()
    while True:
        heard = links.join(rings.toDF("b", "heard"), "b").groupBy(F.col("a").alias("node")).agg(F.min("heard").alias("heard"))
        lower = rings.join(heard, "node").select("node", F.col("ring").alias("old"), F.least("ring", "heard").alias("ring"))
        # A ring's own key may know a smaller one already: following it halves long chains.
        lower = lower.join(rings.toDF("ring", "next"), "ring").select("node", "old", F.least("ring", "next").alias("ring")).checkpoint()
        if lower.filter("ring < old").isEmpty():
            return lower.select("node", "ring")
        rings = lower.select("node", "ring")


def claim_rings(claims: DataFrame, students: DataFrame, min_shared: int = 2) -> DataFrame:
    """Groups of students who claimed at least ``min_shared`` of the same cards, directly or through others.

    Students with fewer cards, and cards that only one of the others claimed,
    are left out before pairs are formed.
    """
    people = students.select(F.col("id").alias("student_key"), "student_id")
    asked = (claims.select("lost_id_id", F.col("claimant_student_id").alias("student_key")).distinct()
             .join(people.select("student_key"), "student_key", "left_semi"))
    busy = asked.groupBy("student_key").count().filter(F.col("count") >= min_shared).select("student_key")
    asked = asked.join(busy, "student_key", "left_semi")
    shared = asked.groupBy("lost_id_id").count().filter("count > 1").select("lost_id_id")
    asked = asked.join(shared, "lost_id_id", "left_semi").checkpoint()
    links = (asked.toDF("lost_id_id", "a").join(asked.toDF("lost_id_id", "b"), "lost_id_id").filter("a < b")
             .groupBy("a", "b").count().filter(F.col("count") >= min_shared)
             .select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
             .select("l.a", "l.b").checkpoint())
    rings = _smallest_reachable(links)
    sizes = rings.groupBy("ring").agg(F.count("*").alias("n_students"))
    linked = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_linked"))
    return (rings.join(sizes, "ring").join(linked, "node").join(people, F.col("node") == F.col("student_key"))
            .select("student_key", "student_id", F.col("ring").alias("ring_key"), "n_students", "n_linked"))


def _share(approved: Column, decided: Column, prior: Column, weight: float) -> Column:
    return (approved + weight * prior) / (decided + weight)


def claim_triage(claims: DataFrame, lost_ids: DataFrame, students: DataFrame, weight: float = 50.0) -> DataFrame:
    """The chance that staff approve each claim, from how they decided other claims like it.

    Claims are alike if the card's number is the claimant's own, and, more
    closely, if card type, length of the proof and the claimant's name on the
    card agree too. The closer group's share of approvals is drawn towards the
    wider one's as if that had ``weight`` claims. A claim's own outcome is taken
    out of both.
    """
    cards = lost_ids.select(F.col("id").alias("lost_id_id"), F.col("student_id").alias("_number"), "student_name", "id_type")
    people = students.select(F.col("id").alias("claimant_student_id"), "student_id", "last_name")
    approved = F.when(F.col("status").isin("approved", "collected"), True).when(F.col("status") == "rejected", False)
    named = F.lower("student_name").contains(F.lower(strip("last_name")))
    rows = (claims.join(cards, "lost_id_id").join(people, "claimant_student_id").select(
        "id", approved.alias("approved"), F.coalesce(strip("_number") == F.col("student_id"), F.lit(False)).alias("own_number"),
        F.struct(F.coalesce("id_type", F.lit("")), F.coalesce(named, F.lit(False)),
                 F.least(F.coalesce(F.length("verification_details"), F.lit(0)) / 20, F.lit(5)).cast("int")).alias("kind")))
    ones = F.sum(F.col("approved").cast("long"))
    close = rows.groupBy("own_number", "kind").agg(F.coalesce(ones, F.lit(0)).alias("yes"), F.count("approved").alias("n"))
    wide = close.groupBy("own_number").agg(F.sum("yes").alias("wide_yes"), F.sum("n").alias("wide_n"))
    own, counted = F.coalesce(F.col("approved").cast("int"), F.lit(0)), F.col("approved").isNotNull().cast("int")
    prior = _share(F.col("wide_yes") - own, F.col("wide_n") - counted, F.lit(0.5), 1.0)
    return (rows.join(F.broadcast(wide), "own_number").join(close, ["own_number", "kind"])
            .select("id", "approved", _share(F.col("yes") - own, F.col("n") - counted, prior, weight).alias("p_approved")))
