"""Jobs that publish to the rating feed from files or from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.functions.lines import rating_line
from reelpulse.operators.records import with_date_key
from reelpulse.sources.feeds import Feed, Order
from reelpulse.sources.rating_files import read_data_lines, steady_splits


def publish_files(
    spark: SparkSession,
    input_dir: str,
    feed: Feed,
    order: Order = Order.BY_KEY,
    **text_options: str,
) -> None:
    """Publish every data line in a directory unchanged, in file name and line order."""
    with steady_splits(spark):
        feed.append(
            with_date_key(read_data_lines(spark, input_dir, **text_options)), order
        )


def publish_ratings(ratings: DataFrame, feed: Feed) -> None:
    """Serialize typed ratings in the rating file line format and publish them."""
    feed.append(with_date_key(ratings.select(rating_line().alias("value"))))
