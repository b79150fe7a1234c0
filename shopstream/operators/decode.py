"""Typed records from keyed JSON, with rejected records set aside (not fatal).

A landed topic holds one row per record copy. ``decode_records`` adds the
record's fields and a ``decode_fault`` column (null when the record decodes);
``accepted``/``rejected`` split on it. Copies of a record are removed with
``distinct_records`` as late in a plan as possible: filters and projections
commute with removing exact copies, so the shuffle carries only the narrow rows
that survive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.jsonfields import (
    CORRUPT,
    datetime_text_sql,
    datetime_value_sql,
    field_fault_sql,
    kind_from_text_sql,
    more_than_object_sql,
    needs_json_type_sql,
    parse_record_sql,
    quoted,
    value_sql,
)
from shopstream.schemas import ORDER_FIELDS, PURCHASE_FIELDS, RECORD_ID, names

FAULT = "decode_fault"

# Record-level fault reasons.
NULL_VALUE = "null value"
BLANK_VALUE = "empty value"
MALFORMED = "malformed json"
NULL_RECORD = "null record"
NOT_OBJECT = "not a json object"


def decode_records(
    df: DataFrame,
    fields: list[tuple[str, str]],
    value_col: str = "record_value",
    keep: list[str] | None = None,
) -> DataFrame:
    """Decode ``value_col`` into ``fields``; add ``decode_fault``.

    ``keep`` names the input columns to carry (default: all but the value).
    The JSON text is parsed once per row (twice only for the rare record with
    a member whose JSON type its text leaves open). Each step below is its own
    projection: a member's type and text are computed once and read by several
    expressions of the next step, which keeps the generated code small.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != value_col]
    kq = [quoted(c) for c in keep]
    names_ = [name for name, _ in fields]
    texts = df.selectExpr(
        *kq, f"{quoted(value_col)} AS _raw", f"{parse_record_sql(quoted(value_col), names_, 'string')} AS _txt"
    )
    ambiguous = " OR ".join(needs_json_type_sql(f"_txt.{quoted(n)}", kind) for n, kind in fields)
    flagged = texts.selectExpr(*kq, "_raw", "_txt", f"({ambiguous}) AS _amb")
    typed = flagged.selectExpr(
        *kq, "_raw", "_txt", "_amb", f"CASE WHEN _amb THEN {parse_record_sql('_raw', names_)} END AS _rec"
    )
    members = []
    for i, (name, kind) in enumerate(fields):
        txt, member = f"_txt.{quoted(name)}", f"_rec.{quoted(name)}"
        members += [
            f"{member} AS _m{i}",
            f"CASE WHEN _amb THEN schema_of_variant({member}) ELSE {kind_from_text_sql(txt, kind)} END AS _k{i}",
            f"CASE WHEN _amb THEN try_variant_get({member}, '$', 'string') ELSE {txt} END AS _t{i}",
        ]
    corrupt = f"coalesce(_txt.{CORRUPT}, _rec.{CORRUPT}, CASE WHEN {more_than_object_sql('_raw')} THEN _raw END)"
    described = typed.selectExpr(*kq, "_raw", f"{corrupt} AS _corrupt", *members)
    prepared_cols = []
    for i, (_, kind) in enumerate(fields):
        prepared_cols += [f"_m{i}", f"_k{i}", f"_t{i}"]
        if kind == "timestamp_ntz":
            prepared_cols.append(f"{datetime_text_sql(f'_k{i}', f'_t{i}', f'_m{i}')} AS _x{i}")
    prepared = described.selectExpr(*kq, "_raw", "_corrupt", *prepared_cols)
    value_exprs = [
        (datetime_value_sql(f"_x{i}") if kind == "timestamp_ntz" else value_sql(kind, f"_k{i}", f"_t{i}", f"_m{i}"))
        + f" AS {quoted(name)}"
        for i, (name, kind) in enumerate(fields)
    ]
    values = prepared.selectExpr(*kq, "_raw", "_corrupt", *[f"_k{i}" for i in range(len(fields))], *value_exprs)
    first_fault = "coalesce(" + ", ".join(
        field_fault_sql(name, quoted(name), f"_k{i}", kind) for i, (name, kind) in enumerate(fields)
    ) + ")"
    raw = F.col("_raw")
    fault = (
        F.when(raw.isNull(), F.lit(NULL_VALUE))
        .when(raw.rlike(r"^\s*$"), F.lit(BLANK_VALUE))
        .when(F.col("_corrupt").isNull(), F.expr(first_fault))
        .when(F.trim(raw, F.lit(" \t\r\n")) == F.lit("null"), F.lit(NULL_RECORD))
        .when(~raw.rlike(r"^[ \t\r\n]*\{"), F.lit(NOT_OBJECT))
        .otherwise(F.lit(MALFORMED))
    )
    out = values.select(*[F.col(c) for c in kq], *[F.col(quoted(n)) for n in names_], fault.alias(FAULT))
    # Counting records and rejects also keeps Catalyst from pushing a filter on
    # the fault below the decoding, which would inline (and repeat) the whole
    # decoder inside the filter.
    out = out.observe(
        f"decode-{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("records"),
        F.count(F.col(FAULT)).alias("rejected"),
    )
    # A rejected record keeps none of its fields, so they reach no table or shuffle.
    kept = [F.when(F.col(FAULT).isNull(), F.col(quoted(n))).alias(n) for n in names_]
    return out.select(*[F.col(c) for c in kq], *kept, FAULT)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col(FAULT).isNull()).drop(FAULT)


def rejected(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected records by the given columns and reason; never the payload."""
    return decoded.filter(F.col(FAULT).isNotNull()).select(*keep, F.col(FAULT).alias("reason"))


def distinct_records(df: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """One row per record: rows equal in the record id are copies of one record.

    Copies are equal in every column, so in batch a hash ``distinct`` over the
    columns at hand removes them (map-side partial aggregation, no sort). The
    record id is unique per record, so no key is hot. On a stream, dropping by
    id keeps the ids seen so far as state (not whole rows), so copies arriving
    in later micro-batches are dropped too, however late.
    """
    if df.isStreaming:
        return df.dropDuplicates(record_id or RECORD_ID)
    return df.distinct()


def distinct_fields(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """Some fields of the accepted records, one row per record. Only they and the
    record's id and key are moved to remove copies."""
    return distinct_records(accepted(decoded).select(*RECORD_ID, "record_key", *fields))


ORDER_COLUMNS = ["log_partition", "log_offset", "log_time", "record_key", *names(ORDER_FIELDS)]
PURCHASE_COLUMNS = ["log_partition", "log_offset", "log_time", "record_key", *names(PURCHASE_FIELDS)]


def decode_orders(log: DataFrame) -> DataFrame:
    """Orders of a landed order topic, copies not yet removed, with faults."""
    return decode_records(log, ORDER_FIELDS)


def decode_purchases(log: DataFrame) -> DataFrame:
    """Purchases of a landed purchase topic, copies not yet removed, with faults."""
    return decode_records(log, PURCHASE_FIELDS)


def order_source(log: DataFrame) -> DataFrame:
    """Keyed, typed Order rows, one per distinct topic record that decodes."""
    return distinct_records(accepted(decode_orders(log))).select(*ORDER_COLUMNS)


def purchase_source(log: DataFrame) -> DataFrame:
    """Keyed, typed Purchase rows, one per distinct topic record that decodes.
    A null card is kept here; the purchase processor rejects it."""
    return distinct_records(accepted(decode_purchases(log))).select(*PURCHASE_COLUMNS)


def order_decode_rejects(log: DataFrame) -> DataFrame:
    """Order topic records that do not decode, by key and reason."""
    return distinct_records(rejected(decode_orders(log), ["log_partition", "log_offset", "record_key"]))
