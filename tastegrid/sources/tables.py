"""Readers for the rating service's tables, stored as ``<name>.parquet`` under one directory."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import RATING_COLUMNS, AlsParams, Model
from tastegrid.operators.cleaning import deduplicate_events, filter_valid_ratings
from tastegrid.operators.factors import filter_valid_factors
from tastegrid.sources.versions import Version

_RATING_SCHEMA = "user_id long, item_id long, rating double, ts long"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "rating_lines": "file_name string, line_no long, raw_line string",
    "rating_feed": f"event_id long, {_RATING_SCHEMA}, arrived_at timestamp",
    "score_requests": "request_id long, user_id long, item_id long, asked_at timestamp",
    "target_users": "user_id long",
    "user_factors": "user_id long, features array<double>",
    "item_factors": "item_id long, features array<double>",
    "user_factor_updates": "user_id long, run_no int, features array<double>",
}

# Number of latent factors in the stored model.
STORED_RANK = 10


class TableReader:
    """Lazy reader for the raw or cleaned tables in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def raw(self, name: str) -> DataFrame:
        """Read a table without validation or cleaning."""
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def ratings(self) -> DataFrame:
        """Return the valid historical ratings, including duplicates."""
        return filter_valid_ratings(self.raw("ratings"))

    def deliveries(self) -> DataFrame:
        """Return valid feed ratings, including redeliveries, for jobs unaffected by duplicates."""
        return filter_valid_ratings(self.raw("rating_feed")).select(*RATING_COLUMNS)

    def new_ratings(self) -> DataFrame:
        """Return valid feed ratings, deduplicated by event."""
        return deduplicate_events(filter_valid_ratings(self.raw("rating_feed"))).select(
            *RATING_COLUMNS
        )

    def model(self) -> Model:
        """Load the stored model, dropping invalid factor vectors."""
        user_factors = self.raw("user_factors")
        item_factors = self.raw("item_factors")
        return Model(
            filter_valid_factors(user_factors, STORED_RANK),
            filter_valid_factors(item_factors, STORED_RANK),
            AlsParams(rank=STORED_RANK),
        )


class VersionTableReader(TableReader):
    """A :class:`TableReader` for tables committed together as one version."""

    def __init__(self, version: Version):
        super().__init__(version.spark, version.folder)
        self._version = version

    def raw(self, name: str) -> DataFrame:
        return self._version.read(name)
