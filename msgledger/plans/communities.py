"""Communities of mail addresses linked by the messages sent between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.text import fold_address
from msgledger.operators.graph import connected_components
from msgledger.sources.tables import Tables


def address_links(messages: DataFrame, destinations: DataFrame) -> DataFrame:
    """(a, b) = (folded sender, folded recipient) of every destination with both ends."""
    senders = messages.select("message_id", fold_address("sender_address").alias("a"))
    return (destinations.select("message_id", fold_address("recipient_address").alias("b"))
            .join(senders, "message_id")
            .where(F.col("a").isNotNull() & F.col("b").isNotNull())
            .select("a", "b").distinct())


def address_components(spark: SparkSession, root: str) -> DataFrame:
    """Each linked address with its component (smallest address in it) and component size."""
    t = Tables(spark, root)
    return (connected_components(address_links(t.messages, t.destinations))
            .select(F.col("node").alias("address"), "component", "size"))
