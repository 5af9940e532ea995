"""The purchase and view event feeds, which flow from raw requests through a topic into a store."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillflow.sources import tables
from tillflow.sources.messages import TRANSACTION_FORMAT, VIEW_FORMAT, MessageFormat
from tillflow.sources.tables import Table
from tillflow.sources.topics import Topic, open_topic


@dataclass(frozen=True)
class EventFeed:
    """An event type's table for each pipeline stage, topic, message format and sequential id column (`counter`)."""

    requests: Table
    messages: Table
    documents: Table
    topic_name: str
    message_format: MessageFormat
    counter: str

    def topic(
        self, spark: SparkSession, data_dir: str, location: str | None = None
    ) -> Topic:
        """Open the topic at `location`, defaulting to the feed's message table in `data_dir`."""
        return open_topic(spark, location or self.messages.path(data_dir))


PURCHASE_FEED = EventFeed(
    requests=tables.RAW_PURCHASES,
    messages=tables.TRANSACTION_MESSAGES,
    documents=tables.TRANSACTIONS,
    topic_name="transactions",
    message_format=TRANSACTION_FORMAT,
    counter="transaction_id",
)
VIEW_FEED = EventFeed(
    requests=tables.RAW_VIEWS,
    messages=tables.VIEW_MESSAGES,
    documents=tables.VIEWS,
    topic_name="product_views",
    message_format=VIEW_FORMAT,
    counter="view_id",
)
FEEDS = (PURCHASE_FEED, VIEW_FEED)
