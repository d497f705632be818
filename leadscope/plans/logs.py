"""Named jobs over raw delivery lines: inventory, header removal, ingest, quarantine, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.operators import profiles as prof
from leadscope.plans.inputs import CURRENT_VERSION, PREVIOUS_VERSION, Inputs
from leadscope.plans.scoring import compare_versions
from leadscope.sources import log_files as lf
from leadscope.sources.tables import fresh_path, write_table


def log_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: delimiter and counts of header, data, empty and malformed lines."""
    return lf.log_file_inventory(Inputs(spark, folder).log_lines)


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines without any header line, including headers repeated mid-file."""
    return lf.drop_header_rows(Inputs(spark, folder).log_lines)


def ingest_lines(spark: SparkSession, lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse a line table into ``<output>/rows`` and ``<output>/quarantine`` tables.

    Nothing else is stored: each table is written from its own pass over the lines.
    """
    classified = lf.classify_lines(lines)
    write_table(lf.parsed_rows(classified), f"{output}/rows")
    write_table(lf.quarantine(classified), f"{output}/quarantine")
    return spark.read.parquet(f"{output}/rows"), spark.read.parquet(f"{output}/quarantine")


def ingest_log_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed impression rows from raw lines; malformed lines go to a quarantine table."""
    out = output or fresh_path(spark, "ingest")
    rows, _ = ingest_lines(spark, Inputs(spark, folder).log_lines, out)
    return rows


def quarantine_log_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw lines set aside as unparseable, with the reason."""
    out = output or fresh_path(spark, "ingest")
    _, quarantined = ingest_lines(spark, Inputs(spark, folder).log_lines, out)
    return quarantined


def score_new_log_files(spark: SparkSession, folder: str, version: str = CURRENT_VERSION,
                        output: str | None = None, models: str | None = None) -> DataFrame:
    """Whole scoring job on a new day's raw files: parse, profile, route, score, write.

    ``models`` names a model store to use instead of the folder's model table.
    """
    inp = Inputs(spark, folder, models)
    out = output or fresh_path(spark, "score_new_logs")
    rows, _ = ingest_lines(spark, inp.log_lines, out)
    profiles = prof.user_segment_profiles(rows)
    scored = inp.score_profiles(profiles, version, impressions=rows).select(*prof.KEY, "model_id", "score")
    write_table(scored, f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def score_new_log_files_by_version(spark: SparkSession, folder: str, old: str = PREVIOUS_VERSION, new: str = CURRENT_VERSION,
                                   output: str | None = None) -> DataFrame:
    """The new day's raw files scored under two model sets side by side, before the new one goes live."""
    inp = Inputs(spark, folder)
    rows, _ = ingest_lines(spark, inp.log_lines, output or fresh_path(spark, "score_new_logs"))
    return compare_versions(inp, rows, old, new)
