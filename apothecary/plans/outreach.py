"""Whom to warn or write to: members at risk of a double dose, and members who share a phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apothecary.functions.ranking import checkpointed
from apothecary.plans.stock import ingredient_names, sales_lines
from apothecary.sources.store import Store


def duplicate_therapy_alerts(store: Store, days: int = 30) -> DataFrame:
    """Members who bought different medicines with one ingredient at most ``days`` days apart.

    One row per member and ingredient with the number of medicines involved and the latest day.
    A purchase is involved if the lowest and the highest medicine_id around its day differ, so no
    purchases are paired. Ingredients are told apart without regard to case and white space.
    """
    contents = store.medicines.select("medicine_id", ingredient_names("active_ingredient").alias("ingredients"))
    held = store.batches.select("batch_id", "medicine_id").join(contents, "medicine_id").distinct()
    bought = (
        sales_lines(store, F.expr("member_id IS NOT NULL AND transaction_date IS NOT NULL"), ["batch_id"])
        .select("member_id", "batch_id", F.to_date("transaction_date").alias("day"))
        .join(held, "batch_id")
        .select("member_id", "medicine_id", "day", F.explode("ingredients").alias("ingredient"))
    )
    around = Window.partitionBy("member_id", "ingredient").orderBy(F.unix_date("day")).rangeBetween(-days, days)
    return (
        bought.withColumns(
            {"lowest": F.min("medicine_id").over(around), "highest": F.max("medicine_id").over(around)}
        )
        .where("lowest <> highest")
        .groupBy("member_id", "ingredient")
        .agg(F.count_distinct("medicine_id").alias("medicines"), F.max("day").alias("last_clash"))
    )


DUPLICATE_THERAPY_ALERTS_SQL = r"""
WITH parts AS (
  SELECT medicine_id, regexp_replace(unnest(string_split(lower(active_ingredient), '+')), '^\s+|\s+$', '', 'g') AS ingredient
  FROM medicines
), bought AS (
  SELECT DISTINCT i.member_id, p.ingredient, p.medicine_id, CAST(i.transaction_date AS DATE) AS day
  FROM invoice_lines l JOIN invoices i USING (invoice_id) JOIN batches b USING (batch_id)
  JOIN parts p ON p.medicine_id = b.medicine_id
  WHERE i.member_id IS NOT NULL AND i.transaction_date IS NOT NULL AND p.ingredient <> ''
)
SELECT a.member_id, a.ingredient, count(DISTINCT a.medicine_id) AS medicines, max(a.day) AS last_clash
FROM bought a JOIN bought b ON a.member_id = b.member_id AND a.ingredient = b.ingredient
  AND a.medicine_id <> b.medicine_id AND abs(a.day - b.day) <= 30
GROUP BY 1, 2
"""


def _shared(links: DataFrame) -> DataFrame:
    """Different links whose phone still joins several groups."""
    links = links.distinct()
    several = links.groupBy("phone").agg(F.count("*").alias("n")).where("n > 1").select("phone")
    return links.join(several, "phone", "left_semi").select("label", "phone")


def member_contacts(store: Store) -> DataFrame:
    """Groups members who share a phone, directly or through a chain of others.

    Phones are compared by their digits, without extension and leading zeros. The contact's id is
    its lowest member_id; members without a phone are contacts of their own.

    Each round merges every group with the one of lowest rank among those it shares a phone with.
    Ranks are drawn anew each round, so a constant share of the groups goes whatever the order of
    ids along a chain, and the rounds grow with the logarithm of the number of members.
    """
    number = F.regexp_replace("phone_number", "(?is)ext.*", "")
    digits = F.regexp_replace(F.regexp_replace(number, "[^0-9]", ""), "^0+", "")
    groups = store.members.select("member_id").distinct().withColumn("label", F.col("member_id"))
    links = store.members.select(F.col("member_id").alias("label"), F.nullif(digits, F.lit("")).alias("phone"))
    links = checkpointed(_shared(links.where("phone IS NOT NULL")))
    turn = 0
    while not links.isEmpty():
        rank = F.struct(F.xxhash64("label", F.lit(turn)).alias("rank"), F.col("label").alias("into"))
        lowest = links.groupBy("phone").agg(F.min(rank).alias("lowest"))
        moves = links.join(lowest, "phone").groupBy("label").agg(F.min("lowest")["into"].alias("into"))
        moves = checkpointed(moves)
        groups = groups.join(moves, "label", "left").select("member_id", F.coalesce("into", "label").alias("label"))
        groups = checkpointed(groups)
        links = checkpointed(_shared(links.join(moves, "label").select(F.col("into").alias("label"), "phone")))
        turn += 1
    contacts = groups.groupBy("label").agg(
        F.min("member_id").alias("contact_id"), F.count("*").alias("contact_members")
    )
    return groups.join(contacts, "label").select("member_id", "contact_id", "contact_members")
