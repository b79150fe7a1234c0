"""Named batch queries over a folder of retail tables.

Each function takes a Spark session and the folder holding the tables
(``order_log``, ``purchase_log``, ``order_submissions``,
``purchase_submissions``, ``reward_balances``) and returns a DataFrame. Queries
that write outputs (topics, quarantines, logs) write them into a fresh run
folder under the session's shared checkpoint folder and return what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import ALERTS_OUTPUT, DEFAULT_THRESHOLD, ORDERS_INPUT, PURCHASE_INPUT, REWARDS_OUTPUT
from shopstream.operators import alerts as alert_ops
from shopstream.operators import audit, baskets, card_jumps, decode, encode, ingest, name_variants, price_ranges, reports, rewards
from shopstream.operators.decode import accepted, decode_purchases, distinct_records
from shopstream.operators.gaps import offset_ranges
from shopstream.operators.joins import lookup_join
from shopstream.operators.masking import CARD, null_card_rejects
from shopstream.operators.running import accumulated_rewards as accumulate
from shopstream.operators.running import running_totals
from shopstream.plans import jobs, processors
from shopstream.plans.workspace import new_run_folder
from shopstream.sources.tables import (
    ORDER_LOG,
    ORDER_SUBMISSIONS,
    PURCHASE_LOG,
    PURCHASE_SUBMISSIONS,
    REWARD_BALANCES,
    read_table,
)
from shopstream.streaming.merged_table import MergedTable

#: The purchase fields that alerts and rewards are made of.
ALERT_FIELDS = ["customerId", "quantity", "price"]
REWARD_FIELDS = ["lastName", "firstName", "quantity", "price"]
ALERT_ROW = ["log_partition", "log_offset", "record_key", *alert_ops.ALERT_COLUMNS]


def _folders(spark: SparkSession, name: str) -> jobs.JobFolders:
    return jobs.JobFolders(new_run_folder(spark, name))


def _order_log(spark, tables_dir):
    return read_table(spark, tables_dir, ORDER_LOG)


def _purchase_log(spark, tables_dir):
    return read_table(spark, tables_dir, PURCHASE_LOG)


# Landed topics -------------------------------------------------------------------------


def dedupe_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed order topic with exactly one row per topic record, written as a table."""
    folders = _folders(spark, "dedupe-order-log")
    return jobs.stage(distinct_records(_order_log(spark, tables_dir)), folders.staged("order-log"))


def dedupe_purchase_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed purchase topic with exactly one row per topic record, written as a table."""
    folders = _folders(spark, "dedupe-purchase-log")
    return jobs.stage(distinct_records(_purchase_log(spark, tables_dir)), folders.staged("purchase-log"))


def _source_with_quarantine(spark, log: DataFrame, decoded: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Decode once into a written table (with the fault), write the rejects
    by key and reason to the quarantine, and return the accepted rows."""
    folders = _folders(spark, name)
    staged = jobs.stage(distinct_records(decoded), folders.staged("decoded"))
    decode.rejected(staged, processors.RECORD).write.parquet(folders.quarantine(name))
    return accepted(staged).select(*columns)


def order_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders of the order topic; rejected records are written aside."""
    log = _order_log(spark, tables_dir)
    return _source_with_quarantine(spark, log, decode.decode_orders(log), "orders-input", decode.ORDER_COLUMNS)


def purchase_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchases of the purchase topic (cards as decoded); rejected
    records are written aside by key and reason only."""
    log = _purchase_log(spark, tables_dir)
    return _source_with_quarantine(
        spark, log, decode.decode_purchases(log), "purchase-input", decode.PURCHASE_COLUMNS
    )


def order_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order topic records that cannot be decoded, with a reason."""
    return processors.order_rejects(_order_log(spark, tables_dir))


def purchase_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records that cannot be decoded or carry no card, by key and
    reason only; written to the quarantine folder."""
    rejects = processors.purchase_rejects(_purchase_log(spark, tables_dir))
    return jobs.stage(rejects, _folders(spark, "purchase-rejects").quarantine("purchase-input"))


# Totals, filters and alerts ---------------------------------------------------------------


def _line_total(decoded: DataFrame) -> DataFrame:
    source = decode.distinct_fields(decoded, ["quantity", "price"])
    return alert_ops.with_total(source).select(
        "log_partition", "log_offset", "record_key", "quantity", "price", "total"
    )


def order_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's total, quantity times price, unrounded."""
    return _line_total(decode.decode_orders(_order_log(spark, tables_dir)))


def purchase_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase's total, quantity times price, unrounded (null cards included)."""
    return _line_total(decode_purchases(_purchase_log(spark, tables_dir)))


def high_value_orders(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Orders whose total lies strictly above the threshold."""
    source = decode.order_source(_order_log(spark, tables_dir))
    return alert_ops.high_value(source, threshold).drop("log_time")


def _masked(spark, tables_dir, fields: list[str] | None = None) -> DataFrame:
    return processors.masked_purchases(_purchase_log(spark, tables_dir), fields=fields)


def high_value_purchases(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Masked purchases whose total lies strictly above the threshold."""
    return alert_ops.high_value(_masked(spark, tables_dir), threshold).drop("log_time")


def order_alerts(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """A HIGH_VALUE alert per high-value order."""
    return processors.order_alerts(_order_log(spark, tables_dir), threshold)


def purchase_alerts(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """A HIGH_VALUE alert per high-value masked purchase, naming its customer id."""
    return processors.purchase_alerts(_masked(spark, tables_dir, ALERT_FIELDS), threshold)


def _all_alerts(spark, tables_dir, threshold) -> DataFrame:
    return alert_ops.all_alerts(
        processors.order_alerts(_order_log(spark, tables_dir), threshold),
        processors.purchase_alerts(_masked(spark, tables_dir, ALERT_FIELDS), threshold),
    )


def all_alerts(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Order and purchase alerts as the one alert stream, no deduplication."""
    return _all_alerts(spark, tables_dir, threshold)


# Masking ------------------------------------------------------------------------------------


def mask_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with their card masked to its fourth group; null cards excluded."""
    return _masked(spark, tables_dir).drop("log_time")


def require_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases without a card, with the record format's error, written aside."""
    purchases = distinct_records(
        accepted(decode_purchases(_purchase_log(spark, tables_dir))).select(*processors.RECORD, CARD)
    )
    rejects = null_card_rejects(purchases, processors.RECORD)
    return jobs.stage(rejects, _folders(spark, "require-card").quarantine("null-cards"))


# Rewards ------------------------------------------------------------------------------------


def reward_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase's loyalty id, ``lastName,firstName``."""
    source = decode.distinct_fields(
        decode_purchases(_purchase_log(spark, tables_dir)), ["customerId", "lastName", "firstName"]
    )
    return rewards.with_loyalty_id(source).select(
        "log_partition", "log_offset", "record_key", "customerId", "lastName", "firstName", "loyaltyId"
    )


def reward_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points each purchase earns: its total truncated and saturated to an int."""
    source = decode.distinct_fields(decode_purchases(_purchase_log(spark, tables_dir)), ["quantity", "price"])
    return rewards.with_points(source).select("log_partition", "log_offset", "record_key", "purchaseTotal", "points")


def _rewards(spark, tables_dir) -> DataFrame:
    return rewards.purchase_rewards(_masked(spark, tables_dir, REWARD_FIELDS))


def purchase_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Reward per valid purchase, whatever the threshold."""
    return _rewards(spark, tables_dir)


def add_previous_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reward with its loyalty customer's earlier balance added to the
    total points (32-bit wrap-around); rewards are adjusted independently.

    The balance table is broadcast when a size check proves it small, else
    joined with salting, so a hot loyalty id never lands in one task."""
    balances = read_table(spark, tables_dir, REWARD_BALANCES).select("customerId", "previousTotalPoints")
    joined = lookup_join(_rewards(spark, tables_dir), balances, "customerId", ["log_partition", "log_offset"])
    total = rewards.add_points(F.col("totalRewardPoints"), F.col("previousTotalPoints"))
    return joined.select(
        "log_partition", "log_offset", "record_key", "rewardId", "customerId", "purchaseTotal",
        total.alias("totalRewardPoints"), "currentRewardPoints", "daysFromLastPurchase",
    )


def running_reward_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reward with its loyalty id's running total of points so far,
    ordered by log time, partition and offset (32-bit wrap-around).

    The rewards are written once and read by both levels of the prefix sum,
    so the topic is decoded once."""
    rewards_table = jobs.stage(_rewards(spark, tables_dir), _folders(spark, "running-rewards").staged("rewards"))
    return running_totals(rewards_table)


def accumulated_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rewards, each with the customer's balance so far and the days since the
    last purchase; also appended to the reward topic under the purchase record's key."""
    folders = _folders(spark, "accumulated-rewards")
    masked = _masked(spark, tables_dir, [*REWARD_FIELDS, "purchaseDate"])
    earned = rewards.purchase_rewards(masked, [*processors.RECORD, "log_time", "purchaseDate"])
    balances = read_table(spark, tables_dir, REWARD_BALANCES)
    complete = jobs.stage(accumulate(jobs.stage(earned, folders.staged("rewards")), balances), folders.staged("complete-rewards"))
    topic = complete.select(*processors.RECORD, encode.reward_json().alias("value"))
    jobs.append_topic(topic, folders.topic(REWARDS_OUTPUT))
    return complete


def reward_balance_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loyalty balance table after this period: touched ids updated,
    new ids inserted, the rest kept as they were; written as a new table."""
    return jobs.stage(
        merged_balances(read_table(spark, tables_dir, REWARD_BALANCES), _rewards(spark, tables_dir)),
        _folders(spark, "reward-balances").staged("reward-balances"),
    )


def merged_balances(balances: DataFrame, reward_rows: DataFrame) -> DataFrame:
    """Upsert per-id earnings into balances.

    Earnings are summed per loyalty id first (partial aggregation before the
    shuffle, so a hot id costs one row per task); the per-id sums then meet
    the balances in a full outer join on a unique key."""
    earned = reward_rows.groupBy("customerId").agg(
        F.pmod(F.sum(F.col("currentRewardPoints").cast("long")), F.lit(4294967296)).alias("_earned"),
        F.max("log_time").alias("_latest"),
    )
    joined = balances.join(earned, on="customerId", how="full_outer")
    touched = F.col("_earned").isNotNull()
    points = F.when(touched, rewards.add_points(F.col("_earned"), F.col("previousTotalPoints"))).otherwise(
        F.col("previousTotalPoints")
    )
    return joined.select(
        "customerId",
        points.alias("previousTotalPoints"),
        F.when(touched, F.col("_latest")).otherwise(F.col("updatedAt")).alias("updatedAt"),
    )


# Encoding and sinks ------------------------------------------------------------------------


def encode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders written back as keyed JSON records."""
    return encode.encode_orders(decode.order_source(_order_log(spark, tables_dir)))


def encode_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded purchases (cards unmasked) written back as keyed JSON records."""
    return encode.encode_purchases(decode.purchase_source(_purchase_log(spark, tables_dir)))


ALERT_TOPIC_DDL = (
    "log_partition int, log_offset bigint, record_key string, source string, input_topic string, value string"
)


def alert_sink(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All alerts appended to the alerts topic under the triggering record's
    key, through one writer for both kinds. Returns the topic's rows."""
    folders = _folders(spark, "alert-sink")
    alerts = jobs.stage(_all_alerts(spark, tables_dir, threshold), folders.staged("alerts"))
    jobs.write_alerts(alerts, folders)
    return spark.read.parquet(folders.topic(ALERTS_OUTPUT)).select("record_key", "value")


def alert_sink_to(spark: SparkSession, tables_dir: str, folder: str, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Append all alerts of both logs to the alerts topic folder ``folder``."""
    jobs.append_topic(processors.alert_envelopes(_all_alerts(spark, tables_dir, threshold)), folder)


def masked_purchase_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every masked purchase appended to the masked-purchase topic as keyed JSON."""
    folders = _folders(spark, "masked-purchase-sink")
    path = folders.topic("purchase-masked-topic")
    processors.masked_envelopes(_masked(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path).select("record_key", "value")


def reward_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Reward per valid purchase appended to the reward topic, keyed by
    the purchase record's key."""
    folders = _folders(spark, "reward-sink")
    path = folders.topic("reward-accumulator-output")
    processors.reward_envelopes(_masked(spark, tables_dir, REWARD_FIELDS)).write.parquet(path)
    return spark.read.parquet(path).select("record_key", "value")


# Logs ------------------------------------------------------------------------------------------


def masked_purchase_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A log line per masked purchase in the record's own text form."""
    folders = _folders(spark, "masked-purchase-log")
    lines = jobs.stage(audit.masked_purchase_log(_masked(spark, tables_dir)), folders.staged("lines"))
    jobs.write_lines(lines, folders.log("masked-purchases"))
    return lines


def audit_log(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Received-order lines for every decoded order and emitted-alert lines
    for every alert of both processors, written as a text log."""
    folders = _folders(spark, "audit-log")
    orders = decode.order_source(_order_log(spark, tables_dir))
    received = orders.select(
        F.lit("received_order").alias("kind"), F.lit("order_log").alias("topic"),
        "log_partition", "log_offset", audit.received_order_line().alias("line"),
    )
    alerts = jobs.stage(_all_alerts(spark, tables_dir, threshold), folders.staged("alerts"))
    emitted = alerts.select(
        F.lit("emitted_alert").alias("kind"),
        F.when(F.col("source") == alert_ops.ORDER_ALERT_SOURCE, "order_log").otherwise("purchase_log").alias("topic"),
        "log_partition", "log_offset", audit.emitted_alert_line().alias("line"),
    )
    lines = jobs.stage(received.unionByName(emitted), folders.staged("lines"))
    jobs.write_lines(lines, folders.log("audit"))
    return lines


# Ingest ----------------------------------------------------------------------------------------


def normalize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted orders with ids and times filled by the order endpoint's rules."""
    return ingest.normalize_orders(read_table(spark, tables_dir, ORDER_SUBMISSIONS))


def normalize_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted purchases with blank ids and missing dates filled."""
    return ingest.normalize_purchases(read_table(spark, tables_dir, PURCHASE_SUBMISSIONS))


def order_submission_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order requests whose body is not a usable Order."""
    return ingest.order_submission_rejects(read_table(spark, tables_dir, ORDER_SUBMISSIONS))


def purchase_submission_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase requests whose body is not a usable Purchase."""
    return ingest.purchase_submission_rejects(read_table(spark, tables_dir, PURCHASE_SUBMISSIONS))


def order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted orders published to the order topic folder, once per request."""
    folders = _folders(spark, "order-ingest")
    topic = jobs.order_ingest(spark, read_table(spark, tables_dir, ORDER_SUBMISSIONS), folders)
    return topic.select("request_seq", "record_key", F.col("record_value").alias("value"))


def purchase_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted purchases published, cards unmasked, to the purchase topic folder."""
    folders = _folders(spark, "purchase-ingest")
    topic = jobs.purchase_ingest(spark, read_table(spark, tables_dir, PURCHASE_SUBMISSIONS), folders)
    return topic.select("request_seq", "record_key", F.col("record_value").alias("value"))


# Processor jobs ------------------------------------------------------------------------------


def order_alert_job(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The order processor over the whole order topic; returns the alerts written."""
    folders = _folders(spark, "order-alert-job")
    return jobs.order_alert_job(spark, _order_log(spark, tables_dir), folders, threshold).select(*ALERT_ROW)


def purchase_fanout_job(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The purchase processor over the whole purchase topic; returns every
    written record with its output topic."""
    folders = _folders(spark, "purchase-fanout-job")
    return jobs.purchase_fanout_job(spark, _purchase_log(spark, tables_dir), folders, threshold)


def processor_metrics(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One run of both processors in numbers: records read, copies dropped, records set
    aside by reason and records written by topic. Kept in the run's own folder."""
    folders = _folders(spark, "processor-metrics")
    order_log, purchase_log = _order_log(spark, tables_dir), _purchase_log(spark, tables_dir)
    jobs.order_alert_job(spark, order_log, folders, threshold)
    jobs.purchase_fanout_job(spark, purchase_log, folders, threshold)
    counts = jobs.job_metrics(order_log, folders, ORDERS_INPUT).unionByName(jobs.job_metrics(purchase_log, folders, PURCHASE_INPUT))
    return jobs.stage(counts.coalesce(1), f"{folders.root}/metrics")


def order_end_to_end(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Submitted orders through ingest, the order topic and the order
    processor to alerts and listener log lines."""
    folders = _folders(spark, "order-end-to-end")
    topic = jobs.order_ingest(spark, read_table(spark, tables_dir, ORDER_SUBMISSIONS), folders)
    alerts = jobs.order_alert_job(spark, topic, folders, threshold)
    lines = alerts.select(audit.listener_line().alias("line"))
    jobs.write_lines(lines, folders.log("alert-listener"))
    # Ingest publishes a request under its own number as the offset.
    return alerts.select(F.col("log_offset").alias("request_seq"), "record_key", *alert_ops.ALERT_COLUMNS)


def purchase_end_to_end(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Submitted purchases through ingest, the purchase topic and the purchase
    processor to masked, alert and reward outputs."""
    folders = _folders(spark, "purchase-end-to-end")
    topic = jobs.purchase_ingest(spark, read_table(spark, tables_dir, PURCHASE_SUBMISSIONS), folders)
    outputs = jobs.purchase_fanout_job(spark, topic, folders, threshold)
    return outputs.select("output_topic", F.col("log_offset").alias("request_seq"), "record_key", "value")


# Reports -------------------------------------------------------------------------------------


def resent_purchase_audit(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Purchases that producers published more than once, with the points and alerts given again."""
    content = reports.content_hash(F.col("record_key"), F.col("record_value"))
    log = _purchase_log(spark, tables_dir).withColumn("content", content)
    purchases = processors.masked_purchases(log, extra=["content"], fields=REWARD_FIELDS)
    return reports.resent_purchases(jobs.stage(purchases, _folders(spark, "resent-purchases").staged("purchases")), threshold)


def loyalty_identity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who share a loyalty id with others, or have several themselves."""
    pairs = reports.identity_pairs(_masked(spark, tables_dir, ["customerId", *REWARD_FIELDS]))
    return reports.identity_conflicts(jobs.stage(pairs, _folders(spark, "loyalty-identities").staged("pairs")))


def daily_store_sales(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each store's sales per day and department."""
    fields = ["purchaseDate", "storeId", "department", "quantity", "price"]
    return reports.daily_store_sales(_masked(spark, tables_dir, fields), threshold)


def topic_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offsets of the landed order and purchase topics are there and which are missing."""
    topics = {ORDERS_INPUT: _order_log(spark, tables_dir), PURCHASE_INPUT: _purchase_log(spark, tables_dir)}
    orders, purchases = (offset_ranges(log).select(F.lit(topic).alias("input_topic"), "*") for topic, log in topics.items())
    return orders.unionByName(purchases)


def customer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty ids without a balance that are nearly the name of a stored one."""
    balances = read_table(spark, tables_dir, REWARD_BALANCES)
    unknown = name_variants.unknown_names(_rewards(spark, tables_dir), balances)
    return name_variants.name_variants(jobs.stage(unknown, _folders(spark, "name-variants").staged("unknown")), balances)


def card_store_jumps(spark: SparkSession, tables_dir: str, minutes: int = card_jumps.DEFAULT_MINUTES) -> DataFrame:
    """Purchases with a card that was used in another store minutes before."""
    uses = card_jumps.card_uses(accepted(decode_purchases(_purchase_log(spark, tables_dir))))
    return card_jumps.card_store_jumps(uses, minutes)


def department_price_outliers(
    spark: SparkSession, tables_dir: str, width: float = price_ranges.DEFAULT_WIDTH, summaries: str | None = None
) -> DataFrame:
    """Purchases priced far outside their department's usual range.

    ``summaries`` is the folder that keeps the price summaries of earlier runs. Days that
    have one are not summed up again, so run this after a day has ended."""
    folders = _folders(spark, "price-outliers")
    purchases = jobs.stage(_masked(spark, tables_dir, ["department", "price"]), folders.staged("purchases"))
    table = MergedTable(spark, summaries or folders.staged("summaries"), price_ranges.SUMMARY_DDL, price_ranges.merged_prices)
    add_days(table, purchases)
    usual = jobs.stage(price_ranges.usual_prices(table.read()), folders.staged("usual-prices"))
    return price_ranges.price_outliers(purchases, usual, width)


def add_days(table: MergedTable, purchases: DataFrame) -> None:
    """Add the price summaries of all days after the table's last one, which is its version."""
    if table.version is not None:
        purchases = purchases.where(F.col("log_time") >= F.timestamp_seconds(F.lit((table.version + 1) * 86400)))
    last = purchases.select(F.floor(F.unix_seconds(F.max("log_time")) / 86400)).first()[0]
    if last is not None:
        table.add(price_ranges.daily_prices(purchases), last)


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items customers buy together on one day, and how much more often than by chance."""
    items = baskets.basket_items(_masked(spark, tables_dir, ["customerId", "itemPurchased", "purchaseDate", "quantity"]))
    return baskets.items_bought_together(jobs.stage(items, _folders(spark, "baskets").staged("items")))
