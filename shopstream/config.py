"""Settings shared by the order and purchase processors."""

from __future__ import annotations

from dataclasses import dataclass

# Alert threshold shared by both processors: a total strictly above it alerts.
DEFAULT_THRESHOLD = 100.0

# Topic names of the retail event system.
ORDERS_INPUT = "orders-input"
PURCHASE_INPUT = "purchase-input"
ALERTS_OUTPUT = "alerts-output"
REWARDS_OUTPUT = "reward-accumulator-output"
MASKED_PURCHASES_OUTPUT = "purchase-masked-topic"

# Fixed alert fields.
ALERT_SEVERITY = "HIGH_VALUE"
ORDER_ALERT_SOURCE = "order-stream-processor"
PURCHASE_ALERT_SOURCE = "purchase-stream-processor"

# Error text the purchase record gives for a missing card.
NULL_CARD_ERROR = "Credit Card can't be null"

# Commit interval of the continuous processors.
DEFAULT_TRIGGER_INTERVAL = "1 second"


@dataclass(frozen=True)
class ProcessorSettings:
    """Settings that the processors share.

    ``topics_root`` holds one folder per topic, named by the topic;
    ``checkpoint_root`` scopes all saved streaming progress, one subfolder per
    query, so a new root starts over and the same root resumes.
    """

    topics_root: str
    checkpoint_root: str
    threshold: float = DEFAULT_THRESHOLD
    trigger_interval: str = DEFAULT_TRIGGER_INTERVAL

    def topic(self, name: str) -> str:
        return f"{self.topics_root.rstrip('/')}/{name}"

    def checkpoint(self, query_name: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{query_name}"
