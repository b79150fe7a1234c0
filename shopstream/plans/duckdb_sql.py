"""DuckDB SQL stating what several batch queries return.

Each constant is one DuckDB query over the tables registered as views under
their names (``order_log``, ``purchase_log``). They restate the decoding rules
with DuckDB's JSON functions, independently of the Spark plans, and serve as
test oracles. DuckDB's JSON reader differs from the record format on input
the tables do not hold (a bare ``NaN`` literal, trailing text after the
object, repeated member names).
"""

from __future__ import annotations

# The fields of each record and the rule each one follows.
_ORDER_FIELDS = [
    ("orderId", "text"), ("productName", "text"), ("quantity", "int"), ("price", "double"),
    ("customerEmail", "text"), ("timestamp", "time"),
]
_PURCHASE_FIELDS = [
    ("purchaseId", "text"), ("firstName", "text"), ("lastName", "text"), ("customerId", "text"),
    ("creditCardNumber", "text"), ("itemPurchased", "text"), ("department", "text"), ("employeeId", "text"),
    ("quantity", "int"), ("price", "double"), ("purchaseDate", "time"), ("zipCode", "text"), ("storeId", "text"),
]

_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_TIME_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?Z?"
_DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _kind(name: str) -> str:
    return f"json_type(o, '$.\"{name}\"')"


def _text(name: str) -> str:
    return f"json_extract_string(o, '$.\"{name}\"')"


def _value(name: str, rule: str) -> str:
    k, t = _kind(name), _text(name)
    if rule == "text":
        return f"CASE WHEN {k} IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN {t} END"
    if rule == "int":
        return (
            f"CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN 0 "
            f"WHEN {k} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({t} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({t} AS INTEGER) "
            f"WHEN {k} = 'DOUBLE' AND CAST({t} AS DOUBLE) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(trunc(CAST({t} AS DOUBLE)) AS INTEGER) "
            f"WHEN {k} = 'VARCHAR' AND regexp_full_match({t}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({t} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST({t} AS INTEGER) END"
        )
    if rule == "double":
        return (
            f"CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN 0.0 "
            f"WHEN {k} IN {_NUMBER} THEN CAST({t} AS DOUBLE) "
            f"WHEN {k} = 'VARCHAR' AND ({t} = 'NaN' OR regexp_full_match({t}, '{_DECIMAL_TEXT}')) "
            f"THEN CAST({t} AS DOUBLE) END"
        )
    # a local date-time: text by pattern, or an array of 5 to 7 integers
    arr = f"CAST(json_extract(o, '$.\"{name}\"') AS BIGINT[])"
    as_text = (
        f"CASE WHEN {k} = 'VARCHAR' AND regexp_full_match({t}, '{_TIME_TEXT}') THEN {t} "
        f"WHEN {k} = 'ARRAY' AND len({arr}) BETWEEN 5 AND 7 THEN "
        f"lpad(CAST({arr}[1] AS VARCHAR), 4, '0') || '-' || lpad(CAST({arr}[2] AS VARCHAR), 2, '0') || '-' || "
        f"lpad(CAST({arr}[3] AS VARCHAR), 2, '0') || 'T' || lpad(CAST({arr}[4] AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST({arr}[5] AS VARCHAR), 2, '0') || "
        f"CASE WHEN len({arr}) >= 6 THEN ':' || lpad(CAST({arr}[6] AS VARCHAR), 2, '0') ELSE '' END || "
        f"CASE WHEN len({arr}) = 7 THEN '.' || lpad(CAST({arr}[7] AS VARCHAR), 9, '0') ELSE '' END END"
    )
    return as_text


def _time_from_text(col: str) -> str:
    """Normalized text 'YYYY-MM-DDThh:mm:ss.ffffff' parsed strictly; null when impossible."""
    secs = f"CASE WHEN substr({col}, 17, 1) = ':' THEN substr({col}, 18, 2) ELSE '00' END"
    frac = f"CASE WHEN substr({col}, 20, 1) = '.' THEN rpad(replace(substr({col}, 21, 6), 'Z', ''), 6, '0') ELSE '000000' END"
    norm = f"substr({col}, 1, 16) || ':' || {secs} || '.' || {frac}"
    return (
        f"CASE WHEN CAST({secs} AS INTEGER) <= 59 "
        f"THEN CAST(try_strptime({norm}, '%Y-%m-%dT%H:%M:%S.%f') AS TIMESTAMP) END"
    )


def _decoded(table: str, fields) -> str:
    """One row per distinct record of ``table``: decoded fields and ``ok``."""
    raw_values = ",\n       ".join(f"{_value(n, r)} AS \"{n}\"" for n, r in fields)
    out = []
    oks = []
    for n, r in fields:
        if r == "time":
            out.append(f"{_time_from_text(chr(34) + n + chr(34))} AS \"{n}\"")
            oks.append(f"(\"{n}_kind\" IS NULL OR \"{n}_kind\" = 'NULL' OR {_time_from_text(chr(34) + n + chr(34))} IS NOT NULL)")
        elif r == "text":
            out.append(f"\"{n}\"")
            oks.append(f"(\"{n}_kind\" IS NULL OR \"{n}_kind\" = 'NULL' OR \"{n}\" IS NOT NULL)")
        else:
            out.append(f"\"{n}\"")
            oks.append(f"\"{n}\" IS NOT NULL")
    kinds = ",\n       ".join(f"{_kind(n)} AS \"{n}_kind\"" for n, _ in fields)
    return f"""
WITH records AS (
  SELECT DISTINCT log_partition, log_offset, log_time, record_key, record_value FROM {table}
), objects AS (
  SELECT log_partition, log_offset, log_time, record_key,
         CASE WHEN record_value IS NOT NULL AND json_valid(record_value)
              AND json_type(CAST(record_value AS JSON)) = 'OBJECT' THEN CAST(record_value AS JSON) END AS o
  FROM records
), raw AS (
  SELECT log_partition, log_offset, log_time, record_key, o IS NOT NULL AS parsed,
       {raw_values},
       {kinds}
  FROM objects
)
SELECT log_partition, log_offset, log_time, record_key,
       {", ".join(out)},
       parsed AND {" AND ".join(oks)} AS ok
FROM raw"""


DECODED_ORDERS_SQL = _decoded("order_log", _ORDER_FIELDS)
DECODED_PURCHASES_SQL = _decoded("purchase_log", _PURCHASE_FIELDS)

_ORDER_COLS = ", ".join(["log_partition", "log_offset", "log_time", "record_key"] + [f'"{n}"' for n, _ in _ORDER_FIELDS])
_PURCHASE_COLS = ", ".join(
    ["log_partition", "log_offset", "log_time", "record_key"] + [f'"{n}"' for n, _ in _PURCHASE_FIELDS]
)

# Landed topics with one row per record.
DISTINCT_ORDER_LOG_SQL = "SELECT DISTINCT * FROM order_log"
DISTINCT_PURCHASE_LOG_SQL = "SELECT DISTINCT * FROM purchase_log"

# Decoded orders and purchases.
ORDER_SOURCE_SQL = f"SELECT {_ORDER_COLS} FROM ({DECODED_ORDERS_SQL}) WHERE ok"
PURCHASE_SOURCE_SQL = f"SELECT {_PURCHASE_COLS} FROM ({DECODED_PURCHASES_SQL}) WHERE ok"

# Totals: quantity times price in double precision.
ORDER_LINE_TOTAL_SQL = f"""
SELECT log_partition, log_offset, record_key, quantity, price, CAST(quantity AS DOUBLE) * price AS total
FROM ({ORDER_SOURCE_SQL})"""
PURCHASE_LINE_TOTAL_SQL = f"""
SELECT log_partition, log_offset, record_key, quantity, price, CAST(quantity AS DOUBLE) * price AS total
FROM ({PURCHASE_SOURCE_SQL})"""

# Orders strictly above the default threshold of 100.0; NaN never.
HIGH_VALUE_ORDERS_SQL = f"""
SELECT log_partition, log_offset, record_key, "orderId", "productName", quantity, price, "customerEmail",
       "timestamp", CAST(quantity AS DOUBLE) * price AS total
FROM ({ORDER_SOURCE_SQL})
WHERE NOT isnan(CAST(quantity AS DOUBLE) * price) AND CAST(quantity AS DOUBLE) * price > 100.0"""

# Masked purchases: the fourth dash-separated group, empty parts at the end dropped.
MASK_CARDS_SQL = f"""
SELECT log_partition, log_offset, record_key, "purchaseId", "firstName", "lastName", "customerId",
       CASE WHEN len(string_split(rtrim("creditCardNumber", '-'), '-')) < 4 OR rtrim("creditCardNumber", '-') = ''
            THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(rtrim("creditCardNumber", '-'), '-')[4] END AS "creditCardNumber",
       "itemPurchased", department, "employeeId", quantity, price, "purchaseDate", "zipCode", "storeId"
FROM ({PURCHASE_SOURCE_SQL})
WHERE "creditCardNumber" IS NOT NULL"""

# Purchases without a card.
REQUIRE_CARD_SQL = f"""
SELECT log_partition, log_offset, record_key, 'Credit Card can''t be null' AS error
FROM ({PURCHASE_SOURCE_SQL})
WHERE "creditCardNumber" IS NULL"""

# Loyalty id: lastName,firstName with null written as null.
REWARD_CUSTOMER_ID_SQL = f"""
SELECT log_partition, log_offset, record_key, "customerId", "lastName", "firstName",
       coalesce("lastName", 'null') || ',' || coalesce("firstName", 'null') AS "loyaltyId"
FROM ({PURCHASE_SOURCE_SQL})"""

# Points: the total truncated toward zero and saturated to 32 bits; NaN gives 0.
REWARD_POINTS_SQL = f"""
SELECT log_partition, log_offset, record_key, CAST(quantity AS DOUBLE) * price AS "purchaseTotal",
       CASE WHEN isnan(CAST(quantity AS DOUBLE) * price) THEN 0
            ELSE CAST(trunc(greatest(least(CAST(quantity AS DOUBLE) * price, 2147483647), -2147483648)) AS INTEGER)
       END AS points
FROM ({PURCHASE_SOURCE_SQL})"""
