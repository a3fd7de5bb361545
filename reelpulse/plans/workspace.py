"""Shared plan helpers: a per-plan output workspace and the rating archive split by delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.scratch import scratch_folder
from reelpulse.sinks.parquet import AppendTable, KeyedTable
from reelpulse.sources.feeds import Feed, FeedStart, FolderFeed
from reelpulse.sources.tables import read_table
from reelpulse.streaming.replay import Deliveries
from reelpulse.streaming.runner import StreamRunner


class Workspace:
    """Tables, feeds and checkpoints stored under `folder`, which defaults to a scratch folder.

    Each plan needs its own folder. Streams started by `runner` stop once they have processed all
    available data.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self._spark = spark
        self._folder = folder or scratch_folder(spark)
        self.runner = StreamRunner(self.path("checkpoints"), until_caught_up=True)

    def path(self, name: str) -> str:
        """Return the path of `name` within the workspace."""
        return f"{self._folder}/{name}"

    def stream(self, feed: Feed, start_at: FeedStart = "earliest") -> DataFrame:
        """Stream a feed, reusing the start position from this workspace's first run."""
        return feed.stream(self._spark, start_at, self.runner.folder("rating-feed"))

    def feed(self, name: str) -> FolderFeed:
        """Return the named folder feed, creating an empty one if it does not exist."""
        return FolderFeed(self.path(name)).create(self._spark)

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return the named append table, which is initially empty."""
        return AppendTable(self._spark, self.path(name), schema)

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str] = schemas.SUMMARY_KEY
    ) -> KeyedTable:
        """Return the named keyed table, initially empty. The default key is window and movie."""
        return KeyedTable(self._spark, self.path(name), schema, keys)


def archive_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Read the rating archive by delivery. Drop `user_id`, the widest column, unused in replays."""
    return Deliveries(read_table(spark, data_dir, "ratings").drop("user_id"))
