"""shopstream: retail order and purchase event processing on Spark.

The library turns landed topic records and raw ingest bodies into typed
orders and purchases, masks card numbers, raises high-value alerts and keeps
loyalty points. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark column expressions, so one definition serves batch tables and
Structured Streaming queries alike.
"""

from shopstream.config import ProcessorSettings

__all__ = ["ProcessorSettings"]
