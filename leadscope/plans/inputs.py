"""Shared building blocks for the named jobs: table reads and common derivations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators import catalog as cat
from leadscope.operators import metros as met
from leadscope.operators import profiles as prof
from leadscope.operators import scoring as sc
from leadscope.operators.joins import broadcast_bounded
from leadscope.sources.model_store import read_models
from leadscope.sources.tables import fresh_path, read_table, write_table

# Model set used for scoring unless a caller picks another.
CURRENT_VERSION = "v2"
PREVIOUS_VERSION = "v1"
# Version name that the training job gives the models it stores.
TRAINED_VERSION = "trained"


class Inputs:
    """Lazily read tables of one folder plus the derivations most jobs share.

    ``models`` is the path of a model store to score with, such as the training
    job's ``<output>/models``; without it the folder's model table is used.
    ``tables`` holds DataFrames that take the place of the folder's tables.
    """

    def __init__(self, spark: SparkSession, folder: str = "", models: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.models = models
        self.tables = tables or {}

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.folder, name)

    @cached_property
    def impressions(self) -> DataFrame:
        return self.table("impressions")

    @cached_property
    def raw_catalog(self) -> DataFrame:
        return self.table("segment_catalog")

    @cached_property
    def roles(self) -> DataFrame:
        return self.table("segment_roles")

    @cached_property
    def metros(self) -> DataFrame:
        return self.table("metros")

    @cached_property
    def model_weights(self) -> DataFrame:
        return read_models(self.spark, self.models) if self.models else self.table("model_weights")

    @cached_property
    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    @cached_property
    def clean_catalog(self) -> DataFrame:
        return cat.clean_segment_catalog(self.raw_catalog)

    @cached_property
    def slot_index(self) -> DataFrame:
        return cat.segment_slot_index(self.clean_catalog)

    @cached_property
    def vector_size(self) -> int:
        """Largest cleaned slot: one scalar from the small catalog."""
        row = self.clean_catalog.agg(F.max("slot").alias("v")).first()
        return int(row["v"] or 0)

    @cached_property
    def lookup(self) -> DataFrame:
        return broadcast_bounded(cat.token_lookup(self.clean_catalog, self.roles))

    def profiles(self, impressions: DataFrame | None = None) -> DataFrame:
        """Profile table (segments, label, features) over the given impression rows."""
        rows = self.impressions if impressions is None else impressions
        return prof.profile_table(prof.annotated_tokens(rows, self.lookup))

    @cached_property
    def logged_metros(self) -> DataFrame:
        return self.resolved(self.impressions)

    def resolved(self, impressions: DataFrame | None = None) -> DataFrame:
        """Metro id of each major metro in the log, as a small stored table: later steps don't scan the log for it again."""
        if impressions is None:
            return self.logged_metros
        path = fresh_path(self.spark, "metro-ids")
        write_table(met.resolve_metro_ids(impressions, self.metros).coalesce(1), path)
        return self.spark.read.parquet(path)

    def model_set(self, version: str) -> DataFrame:
        return self.model_weights.where(F.col("version") == version).select(
            "model_id", "slot", "segment_id", "weight"
        )

    def score_profiles(
        self,
        profiles: DataFrame,
        version: str = CURRENT_VERSION,
        impressions: DataFrame | None = None,
    ) -> DataFrame:
        """Route (user_id, metro_id, segments) profiles to a model and score them."""
        routable = met.routable_models(self.resolved(impressions), self.model_weights, version)
        routed = met.route_model(profiles, routable)
        return sc.score_routed(routed, sc.token_weights(self.model_set(version), self.roles))
