"""Segment catalog: cleaning, slot index, anomaly report and token lookup.

The catalog is a small master list (hundreds to thousands of rows), so its
derived lookups are broadcast after a size check; every join against the
impression log is then a map-side hash probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A catalog row whose id contains this text is retired and carries no id.
RETIRED_MARK = "NULL"
_INTEGER = r"^[+-]?[0-9]+$"


def _classified(raw: DataFrame) -> DataFrame:
    sid = F.col("segment_id")
    trimmed = F.trim(sid)
    retired = sid.contains(RETIRED_MARK)
    integer = trimmed.rlike(_INTEGER) & trimmed.try_cast("bigint").isNotNull()
    slot_text = F.col("slot_text") if "slot_text" in raw.columns else F.col("slot").cast("string")
    return raw.select(
        slot_text.alias("slot_text"),
        F.col("slot").cast("int").alias("slot"),
        sid.alias("raw_id"),
        F.col("segment_name"),
        F.when(retired, "retired").when(~integer, "bad_id").when(F.col("slot").isNull(), "bad_slot").alias("problem"),
        F.when(~retired & integer, trimmed.try_cast("bigint")).alias("segment_id"),
        (~retired & integer & (trimmed != sid)).alias("padded"),
    )


def clean_segment_catalog(raw: DataFrame) -> DataFrame:
    """Retired rows dropped, ids typed, whole repeated rows removed.

    One row per distinct (slot, segment_id, segment_name); names are kept
    exactly as given.  An id may still sit in several slots and a slot may
    hold several ids; ``segment_slot_index`` resolves that.
    """
    return (
        _classified(raw)
        .where(F.col("problem").isNull())
        .select("slot", "segment_id", "segment_name")
        .distinct()
    )


def quarantine_segment_catalog(raw: DataFrame) -> DataFrame:
    """Rows that are not retired but whose id or slot is not an integer, as they were read, with the reason."""
    return (
        _classified(raw)
        .where(F.col("problem").isin("bad_id", "bad_slot"))
        .select(F.col("slot_text").alias("slot"), F.col("raw_id").alias("segment_id"), "segment_name", F.col("problem").alias("reason"))
    )


def segment_slot_index(clean: DataFrame) -> DataFrame:
    """One feature slot per segment id, the highest the catalog lists.

    ``feature_idx = slot - 1``; ``vector_size`` is the largest slot overall,
    gaps in numbering included, repeated on every row.  The single-partition
    window is over the catalog only, which is small by nature.
    """
    per_id = clean.groupBy("segment_id").agg(F.max("slot").alias("slot"))
    return per_id.select(
        "segment_id",
        "slot",
        (F.col("slot") - 1).alias("feature_idx"),
        F.max("slot").over(Window.partitionBy()).alias("vector_size"),
    )


def token_lookup(clean: DataFrame, roles: DataFrame) -> DataFrame:
    """Per segment-id text: catalog membership, feature index and role flags.

    Columns: token, in_catalog, feature_idx (null for ids with a role, which
    never serve as features), is_role, is_lead.  Tokens are the ids'
    decimal text, so ``' 31'`` or ``'031'`` never match ``31``.
    """
    index = segment_slot_index(clean).select(
        F.col("segment_id").cast("string").alias("token"), F.col("feature_idx")
    )
    role = roles.groupBy(F.col("segment_id").cast("string").alias("token")).agg(
        F.max((F.col("role") == "lead").cast("int")).alias("lead_flag")
    )
    joined = index.join(role, "token", "full_outer")
    is_role = F.col("lead_flag").isNotNull()
    return joined.select(
        "token",
        F.col("feature_idx").isNotNull().alias("in_catalog"),
        F.when(~is_role, F.col("feature_idx")).alias("feature_idx"),
        is_role.alias("is_role"),
        F.coalesce(F.col("lead_flag") == 1, F.lit(False)).alias("is_lead"),
    )


def catalog_anomalies(raw: DataFrame) -> DataFrame:
    """Findings about the raw catalog, one row each.

    kinds: ``retired`` / ``bad_id`` / ``padded_id`` per distinct raw
    (slot, id) with the rows involved; ``repeated_row`` per whole row seen
    more than once; ``id_in_many_slots`` per cleaned id in two or more slots
    and ``slot_with_many_ids`` per slot with two or more cleaned ids, with
    the number of distinct slots or ids.  A non-empty
    ``slot_with_many_ids`` means two segments share one feature and should
    be fixed before training.
    """
    c = _classified(raw)
    per_raw = (
        c.where(F.col("problem").isNotNull() | F.col("padded"))
        .select(
            F.coalesce(F.col("problem"), F.lit("padded_id")).alias("kind"),
            "slot",
            F.col("raw_id").alias("segment_id"),
        )
        .groupBy("kind", "slot", "segment_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    repeated = (
        raw.groupBy(F.col("slot").cast("int").alias("slot"), "segment_id", "segment_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("repeated_row").alias("kind"), "slot", "segment_id", "n")
    )
    clean = c.where(F.col("problem").isNull()).select("slot", "segment_id").distinct()
    many_slots = (
        clean.groupBy("segment_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("id_in_many_slots").alias("kind"),
            F.lit(None).cast("int").alias("slot"),
            F.col("segment_id").cast("string").alias("segment_id"),
            "n",
        )
    )
    many_ids = (
        clean.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("slot_with_many_ids").alias("kind"),
            "slot",
            F.lit(None).cast("string").alias("segment_id"),
            "n",
        )
    )
    return per_raw.unionByName(repeated).unionByName(many_slots).unionByName(many_ids)


def check_catalog_for_training(raw: DataFrame, *, strict: bool = False) -> list[str]:
    """Warn (or fail when ``strict``) if a slot holds two different segment ids.

    Returns the warning lines; the findings table is tiny, so collecting it
    is safe.
    """
    shared = catalog_anomalies(raw).where(F.col("kind") == "slot_with_many_ids").collect()
    notes = [f"slot {r['slot']} holds {r['n']} segment ids" for r in shared]
    if notes and strict:
        raise ValueError("catalog slots shared by several ids: " + "; ".join(notes))
    if notes:
        import warnings

        for note in notes:
            warnings.warn(note, stacklevel=2)
    return notes
