"""Raw delivery files: header handling, parsing and quarantine.

Input is a line table (file_name, line_no, line), as landed from the
delivery files or read with :func:`read_log_files`.  Each file's line 1 is
its header; the header's 5th character is the field delimiter, and its
field names give the column positions.  The per-file headers are joined
back to the lines (broadcast when their count is small, else a shuffle
join on file_name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions import parse_log_time
from leadscope.operators.joins import broadcast_bounded
from leadscope.sources.tables import fresh_path, write_table

# Field names of the delivery format and the typed columns they become.
TEXT_FIELDS = {
    "CustomTargeting": "custom_targeting",
    "Metro": "metro",
    "MetroId": "metro_id",
    "DeviceCategory": "device_category",
    "Browser": "browser",
    "AudienceSegmentIds": "audience_segment_ids",
}
ID_FIELDS = {"LineItemId": "line_item_id", "CreativeId": "creative_id", "AdUnitId": "ad_unit_id"}
TIME_FIELD = "Time"

IMPRESSION_COLUMNS = [
    "file_name", "line_no", "event_time", "line_item_id", "creative_id", "ad_unit_id",
    "custom_targeting", "metro", "metro_id", "device_category", "browser", "audience_segment_ids",
]


def read_log_files(spark: SparkSession, path: str, landed: str | None = None) -> DataFrame:
    """Line table of plain or gzip delivery files under a path or glob.

    ``file_name`` is the file's full path, so files of the same name in two
    folders stay apart.  Large plain files are read in splits by several tasks;
    a gzip file can't be split.  The lines are stored once, in ``landed``, with their
    place in their split; the number of lines in the splits before it then gives each
    line's number in its file.
    """
    landed = landed or fresh_path(spark, "landed-lines")
    text = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    write_table(
        text.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", "\r$", "").alias("line"),
        ),
        landed,
    )
    lines = spark.read.parquet(landed)
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    numbered = lines.join(broadcast_bounded(starts), ["file_name", "split"])
    return numbered.select("file_name", (F.col("place") + F.col("start")).alias("line_no"), "line")


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header text, delimiter, a regex matching it, header fields."""
    heads = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    delim = F.substring("header", 5, 1)
    pattern = F.concat(F.lit("\\Q"), delim, F.lit("\\E"))
    return heads.select(
        "file_name",
        "header",
        delim.alias("delimiter"),
        pattern.alias("_pattern"),
        F.split("header", pattern, -1).alias("_names"),
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Lines joined to their file's header facts; header lines flagged."""
    heads = broadcast_bounded(file_headers(lines))
    joined = lines.join(heads, "file_name")
    fields = F.split("line", F.col("_pattern"), -1)
    return joined.select(
        "*",
        (F.col("line") == F.col("header")).alias("is_header"),
        fields.alias("_fields"),
        F.when(F.col("line") == "", F.lit(0)).otherwise(F.size(fields)).alias("n_fields"),
    )


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Every line that differs from its file's header (line 1 and repeats removed)."""
    return with_headers(lines).where(~F.col("is_header")).select("file_name", "line_no", "line")


def _field(name: str) -> F.Column:
    pos = F.array_position("_names", F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("_fields"), pos - 1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with a ``reason`` (header / empty / field_count / bad_time / null for good).

    Files whose header has no ``Time`` field are parsed without event times.
    """
    h = with_headers(lines)
    time = parse_log_time(_field(TIME_FIELD))
    reason = (
        F.when(F.col("is_header"), "header")
        .when(F.col("line") == "", "empty")
        .when(F.col("n_fields") != F.size("_names"), "field_count")
        .when(F.array_contains("_names", TIME_FIELD) & time.isNull(), "bad_time")
    )
    return h.withColumn("reason", reason).withColumn("event_time", time)


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the reason and their field count."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "header")).select(
        "file_name", "line_no", "line", "reason", F.col("n_fields").cast("int").alias("n_fields")
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed impression rows of the good lines, one per (file_name, line_no)."""
    good = classified.where(F.col("reason").isNull())
    cols = [F.col("file_name"), F.col("line_no"), F.col("event_time")]
    for name, out in ID_FIELDS.items():
        v = _field(name)
        cols.append(F.when(v != "", v.try_cast("bigint")).alias(out))
    for name, out in TEXT_FIELDS.items():
        cols.append(F.coalesce(_field(name), F.lit("")).alias(out))
    return good.select(*cols)


def log_file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: delimiter and counts of all, header, empty, short and data lines."""
    h = with_headers(lines)
    short = ~F.col("is_header") & (F.col("line") != "") & (F.col("n_fields") != F.size("_names"))
    per = h.groupBy("file_name").agg(
        F.first("delimiter").alias("delimiter"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_header"), 1)).alias("header_lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("empty_lines"),
        F.count(F.when(short, 1)).alias("short_lines"),
    )
    return per.withColumn(
        "data_lines", F.col("lines") - F.col("header_lines") - F.col("empty_lines") - F.col("short_lines")
    )
