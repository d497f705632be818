"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``threshold`` percent.  Full minima give the band
candidates; two low bits of each minimum, packed into longs, estimate the
similarity by bit counts; links are then confirmed on the full sets.

Large groups never form all pairs.  Equal sets are merged first.  In each band
bucket, members are compared with one central member (the one with the most
neighbours over all bands).  A member that this leaves outside the central
member's component is a stray there.  It is compared with that component until
one member is similar enough, and with the component's other strays; these
comparisons take place inside the join, which returns links and never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.components import connected_components
from leadscope.llm.tables import ROW_KEY, WorkFolder, keyed, work_folder
from leadscope.llm.words import SpanHash, Words, mix, split_words, text_slices

# A pair at similarity 0.8 shares none of 32 bands of 5 minima with a chance of 3 in a million.
BANDS, ROWS = 32, 5
LANES = BANDS * ROWS
LOW_BITS = 2
# Standard errors by which an estimate may miss the threshold before the pair is dropped.
SLACK = 4.5
# Members of a component that one task compares with its strays at a time.
SHARE = 128

_random = np.random.default_rng(5)
_FLIP = _random.integers(0, 2**63, LANES, dtype=np.uint64)
_TIMES = _random.integers(0, 2**63, LANES, dtype=np.uint64) | np.uint64(1)
SKETCH = "doc_id bigint, key_a bigint, key_b bigint, n_shingles bigint, set_id bigint, planes array<bigint>, bands array<bigint>"


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles and their texts' numbers, in text order.

    A text with fewer words than a shingle has one, its whole word sequence.
    """
    span, row, counts = SpanHash(words.hashes()), words.row, words.counts
    at = words.windows(size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    value = np.concatenate((span(at, at + size), span(words.first[short], words.first[short + 1])))
    owner = np.concatenate((row[at], short))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit integers."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.int64)


def nested(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """A list column: the next row of ``rows`` where ``filled``, else an empty list."""
    offsets = np.concatenate(([0], np.cumsum(filled * rows.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel().view(np.int64)))


def sketches(size: int, lower: bool):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            value, owner = distinct_shingles(split_words(batch["text"], lower), size)
            counts = np.bincount(owner, minlength=batch.num_rows)
            filled = counts > 0
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            minima = np.zeros((len(starts), LANES), np.uint64)
            sets = np.zeros(batch.num_rows, np.uint64)
            if len(starts):
                for lane in range(LANES):
                    minima[:, lane] = np.minimum.reduceat((value ^ _FLIP[lane]) * _TIMES[lane], starts)
                sets[filled] = mix(np.add.reduceat(mix(value), starts))
            low = minima >> np.uint64(7)
            planes = np.hstack([packed((low >> np.uint64(b)) & np.uint64(1) > 0) for b in range(LOW_BITS)])
            joined = (minima.reshape(-1, BANDS, ROWS) * _TIMES[:ROWS]).sum(axis=2, dtype=np.uint64)
            bands = mix(joined + np.arange(BANDS, dtype=np.uint64) * _TIMES[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    *(batch[key] for key in ROW_KEY),
                    pa.array(counts),
                    pa.array(sets.view(np.int64)),
                    nested(planes, filled),
                    nested(bands, filled),
                ],
                ["doc_id", *ROW_KEY, "n_shingles", "set_id", "planes", "bands"],
            )

    return sketch


def full_sets(size: int, lower: bool):
    """Fetch the shingles themselves, for texts whose set is wanted."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            value, owner = distinct_shingles(split_words(batch["text"], lower), size)
            offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["set_id"], shingles], ["set_id", "shingles"])

    return collect


def similarity(one: Column, other: Column) -> Column:
    """Jaccard similarity estimated from packed low bits, corrected for chance agreement."""
    longs = -(-LANES // 64)
    agree = None
    for i in range(longs):
        differ = F.lit(0).cast("bigint")
        for plane in range(LOW_BITS):
            at = plane * longs + i
            differ = differ.bitwiseOR(F.get(one, F.lit(at)).bitwiseXOR(F.get(other, F.lit(at))))
        agree = F.bit_count(differ) if agree is None else agree + F.bit_count(differ)
    chance = 2.0**-LOW_BITS
    return ((F.lit(1.0) - agree / F.lit(LANES)) - chance) / (1 - chance)


def cutoff(threshold: int) -> float:
    """Least estimate of a pair that may still reach the threshold."""
    chance = 2.0**-LOW_BITS
    agree = chance + (1 - chance) * threshold / 100
    return threshold / 100 - SLACK * (agree * (1 - agree) / LANES) ** 0.5 / (1 - chance)


def are_similar(one: Column, other: Column, threshold: int) -> Column:
    """Whether two full sets reach the threshold."""
    both = F.size(F.array_intersect(one, other))
    return both * 100 >= (F.size(one) + F.size(other) - both) * threshold


def confirmed(pairs: DataFrame, shingles: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    right = shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    same = are_similar(F.col("one"), F.col("other"), threshold)
    return pairs.join(left, "a").join(right, "b").where(same).select("a", "b")


def stray_links(members: DataFrame, centres: DataFrame, labels: DataFrame, full: DataFrame, threshold: int, work: WorkFolder) -> DataFrame:
    """Links of strays: to the component of a central member they share a bucket with, and to its other strays."""
    label = F.coalesce("label", "set_id").alias("label")
    full = work.save(full.join(labels, F.col("set_id") == F.col("node"), "left").select("set_id", "planes", "shingles", label), "labelled")
    names = full.select("set_id", "label")
    main = centres.select("bucket", F.col("centre").alias("set_id")).join(names, "set_id")
    strays = (
        members.select("bucket", "set_id")
        .join(names, "set_id")
        .join(main.select("bucket", F.col("label").alias("main")), "bucket")
        .where("label != main")
        .select("set_id", "main")
        .distinct()
    )
    strays = work.save(strays.join(full, "set_id"), "strays")
    other = [F.col(c).alias(f"other_{c}") for c in ("set_id", "planes", "shingles", "label")]
    near = similarity(F.col("planes"), F.col("other_planes")) >= cutoff(threshold)
    same = F.when(near, are_similar(F.col("shingles"), F.col("other_shingles"), threshold)).otherwise(F.lit(False))
    # A large component is compared in shares, so that no task holds more than one of them.
    shares = full.groupBy("label").agg(F.ceil(F.count("*") / SHARE).alias("shares"))
    members = full.join(shares, "label").withColumn("other_share", F.pmod(F.xxhash64("set_id"), "shares"))
    visits = strays.join(shares.withColumnRenamed("label", "main"), "main")
    visits = visits.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)))
    here = (F.col("main") == F.col("other_label")) & (F.col("share") == F.col("other_share"))
    attached = visits.join(members.select(*other, "other_share"), here & same, "left_semi")
    attached = work.save(attached.select("set_id", "main").distinct(), "attached")
    loose = strays.join(attached, ["set_id", "main"], "left_anti")
    apart = (F.col("main") == F.col("other_main")) & (F.col("label") != F.col("other_label"))
    linked = loose.join(strays.select(*other, F.col("main").alias("other_main")), apart & same)
    return attached.toDF("a", "b").union(linked.select("set_id", "other_set_id")).distinct()


def similar_sets(docs: DataFrame, sets: DataFrame, size: int, threshold: int, lower: bool, work: WorkFolder) -> DataFrame:
    """Components of the distinct shingle sets: ``node`` (a set) and ``label``."""
    members = sets.select("set_id", "planes", F.explode("bands").alias("bucket"))
    crowds = members.groupBy("bucket").count().where("count > 1")
    members = work.save(members.join(crowds, "bucket"), "members")
    degrees = members.groupBy("set_id").agg(F.sum("count").alias("degree"))
    centres = work.save(
        members.join(degrees, "set_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("degree", "set_id", "planes")).alias("centre"))
        .select("bucket", F.col("centre.set_id").alias("centre"), F.col("centre.planes").alias("centre_planes")),
        "centres",
    )
    near = cutoff(threshold)
    to_centre = (
        members.join(centres, "bucket")
        .where((F.col("set_id") != F.col("centre")) & (similarity(F.col("planes"), F.col("centre_planes")) >= near))
        .select(F.col("centre").alias("a"), F.col("set_id").alias("b"))
        .distinct()
    )
    wanted = members.select("set_id").distinct().join(sets.select("set_id", *[F.col("first")[key].alias(key) for key in ROW_KEY]), "set_id")
    shingles = work.save(
        docs.select("text", *ROW_KEY).join(wanted, ROW_KEY).select("set_id", "text")
        .mapInArrow(full_sets(size, lower), "set_id bigint, shingles array<bigint>")
        .dropDuplicates(["set_id"]),
        "shingles",
    )
    links = work.save(confirmed(to_centre, shingles, threshold), "links-to-centres")
    labels = connected_components(links, work, "first")

    full = shingles.join(sets.select("set_id", "planes"), "set_id")
    more = work.save(stray_links(members, centres, labels, full, threshold, work), "links-of-strays")
    return labels if more.isEmpty() else connected_components(links.union(more), work, "second")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80, lower: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id among the documents reachable over links,
    the document itself included, and ``kept`` marks that document; of several
    texts with this id it marks one.  Null and empty texts have no shingles and no
    links.  A row without ``doc_id`` is a component of its own, without an id, and
    is kept.  Rows repeated in id and text each get an equal row.
    """
    return judged(keyed(docs), size, threshold, lower).select("doc_id", "n_shingles", "component_id", "kept")


def judged(documents: DataFrame, size: int, threshold: int, lower: bool) -> DataFrame:
    """``near_duplicates`` with the row key, for documents that have one."""
    with work_folder(documents.sparkSession, "near-dedup") as work:
        schema = SKETCH
        drawn = work.save(documents.select("doc_id", "text", *ROW_KEY).mapInArrow(sketches(size, lower), schema), "sketches")
        place = F.struct("doc_id", *ROW_KEY)
        sets = work.save(
            drawn.where("n_shingles > 0 and doc_id is not null")
            .groupBy("set_id")
            .agg(F.min(place).alias("first"), F.first("planes").alias("planes"), F.first("bands").alias("bands")),
            "sets",
        )
        labels = similar_sets(documents, sets, size, threshold, lower, work)
        named = sets.join(labels, F.col("set_id") == F.col("node"), "left")
        named = work.save(named.select("set_id", "first", F.coalesce("label", "set_id").alias("label")), "named")
        smallest = named.groupBy("label").agg(F.min("first").alias("component"))
        components = work.save(named.join(smallest, "label").select("set_id", "component"), "components")
        linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        component = F.when(F.col("n_shingles") > 0, F.coalesce("component.doc_id", "doc_id")).otherwise(F.col("doc_id"))
        return (
            drawn.select("doc_id", *ROW_KEY, "n_shingles", "set_id")
            .join(components, "set_id", "left")
            .withColumn("kept", F.when(linked, place == F.col("component")).otherwise(F.lit(True)))
            .select("doc_id", *ROW_KEY, "n_shingles", component.alias("component_id"), "kept")
            .checkpoint()
        )


def keep_one_of_each(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """The first document of every group of near duplicates, with all its columns unchanged.

    Of rows repeated in id and text, one stays.
    """
    documents = keyed(docs)
    found = judged(documents, size, threshold, lower=False)
    gone = found.where("not kept").select(*ROW_KEY).distinct()
    repeated = found.where("kept").groupBy(*ROW_KEY).count().where("count > 1").select(*ROW_KEY).checkpoint()
    once = documents.join(gone.union(repeated), ROW_KEY, "left_anti").select("row")
    one_of_several = documents.join(repeated, ROW_KEY, "left_semi").groupBy(*ROW_KEY).agg(F.first("row").alias("row")).select("row")
    return once.union(one_of_several).select("row.*")
