"""Publish stored readings to a topic."""

import logging

from pyspark.sql import DataFrame

from lanewise.operators.messages import encode_messages
from lanewise.schema import READING_COLUMNS
from lanewise.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_readings(readings: DataFrame, topic: Topic) -> int:
    """Publish each reading as a JSON message, and return the message count once all are delivered."""
    n_rows = readings.count()
    log.info("Publishing %d readings to %s", n_rows, topic)
    topic.publish(encode_messages(readings.select(*READING_COLUMNS)))
    return n_rows
