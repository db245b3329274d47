"""Data contracts: per-field rules, the valid/quarantine split and the envelope.

A contract is a list of named field rules. Each rule is a column expression
that is true when the field fails; a rule that evaluates to null counts as a
failure. All rules of a row are evaluated together, so a rejected row lists
every failing field, and the check is a narrow projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.time import JSON_TIMESTAMP, as_instant, instant_lit

# Exactly three (currency) or two (country) capital letters, nothing around them.
# \z anchors at the very end, so a trailing newline fails.
CURRENCY_PATTERN = r"^[A-Z]{3}\z"
COUNTRY_PATTERN = r"^[A-Z]{2}\z"
# Whole number with optional sign; decimal number; surrounding white space allowed.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


@dataclass(frozen=True)
class Rule:
    field: str
    fails: Callable[[], Column]
    message: str


@dataclass(frozen=True)
class Contract:
    name: str
    fields: Sequence[str]
    rules: Sequence[Rule]
    defaults: dict[str, Callable[[], Column]] = field(default_factory=dict)
    typed: dict[str, Callable[[], Column]] = field(default_factory=dict)


def _c(name: str) -> Column:
    return F.col(name)


def positive_id(name: str) -> Rule:
    return Rule(name, lambda: _c(name).isNull() | (_c(name) <= 0),
                "must be an integer greater than 0")


def positive_number(name: str) -> Rule:
    return Rule(name, lambda: _c(name).isNull() | F.isnan(_c(name)) | (_c(name) <= 0),
                "must be a number greater than 0")


def pattern(name: str, regex: str, message: str) -> Rule:
    return Rule(name, lambda: _c(name).isNull() | ~_c(name).rlike(regex), message)


def required(name: str) -> Rule:
    return Rule(name, lambda: _c(name).isNull(), "field required")


def non_empty(name: str) -> Rule:
    return Rule(name, lambda: _c(name).isNull() | (F.length(_c(name)) < 1),
                "must have at least 1 character")


def not_after(name: str, now: dt.datetime | str) -> Rule:
    limit = as_instant(now)
    return Rule(name, lambda: _c(name).isNull() | (_c(name) > instant_lit(limit)),
                "must be present and not in the future")


def whole_number(name: str) -> Column:
    """The whole number written in a text field (sign kept, white space ignored), else null."""
    digits = F.regexp_extract(_c(name), r"^\s*([+-]?[0-9]+)\s*\z", 1)
    return F.when(_c(name).rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))


def text_whole_positive(name: str) -> Rule:
    def fails() -> Column:
        value = whole_number(name)
        return value.isNull() | (value <= 0)
    return Rule(name, fails, "must be a whole number greater than 0")


def decimal_number(name: str) -> Column:
    """The decimal number written in a text field (white space ignored), else null."""
    number = F.regexp_extract(_c(name), r"^\s*(\S+?)\s*\z", 1)
    return F.when(_c(name).rlike(DECIMAL_PATTERN), number.try_cast("double"))


def text_decimal_non_negative(name: str) -> Rule:
    def fails() -> Column:
        value = decimal_number(name)
        return value.isNull() | F.isnan(value) | (value < 0)
    return Rule(name, fails, "must be a decimal number of at least 0")


def orders_contract(now: dt.datetime | str) -> Contract:
    """Order change rows: positive ids and quantity, positive price, ISO currency,
    an order date not in the future, and a store key (empty passes)."""
    return Contract(
        name="orders",
        fields=["order_id", "customer_id", "product_id", "quantity", "unit_price_local",
                "currency_code", "order_date", "store_key"],
        rules=[positive_id("order_id"), positive_id("customer_id"), positive_id("product_id"),
               positive_id("quantity"), positive_number("unit_price_local"),
               pattern("currency_code", CURRENCY_PATTERN, "must be three capital letters"),
               not_after("order_date", now), required("store_key")],
    )


def exchange_rates_contract() -> Contract:
    """Rates: ISO currency, positive rate, a rate day; the base currency defaults to USD."""
    return Contract(
        name="exchange_rates",
        fields=["currency_code", "rate_to_usd", "base_currency", "rate_date", "fetched_at"],
        rules=[pattern("currency_code", CURRENCY_PATTERN, "must be three capital letters"),
               positive_number("rate_to_usd"), required("rate_date")],
        defaults={"base_currency": lambda: F.coalesce(_c("base_currency"), F.lit("USD"))},
    )


def customers_contract() -> Contract:
    """Customers: positive id, a non-empty name, an ISO-2 country, other fields present."""
    return Contract(
        name="customers",
        fields=["customer_id", "name", "email", "city", "country", "signup_date",
                "customer_segment"],
        rules=[positive_id("customer_id"), non_empty("name"),
               pattern("country", COUNTRY_PATTERN, "must be two capital letters"),
               required("email"), required("city"), required("signup_date"),
               required("customer_segment")],
    )


def supplier_catalog_contract() -> Contract:
    """Parsed catalog text: whole positive ids, non-empty names, a non-negative cost."""
    return Contract(
        name="supplier_catalog",
        fields=["product_id", "product_name", "category", "subcategory", "brand",
                "supplier_id", "unit_cost", "source_file"],
        rules=[text_whole_positive("product_id"), non_empty("product_name"),
               non_empty("category"), non_empty("subcategory"), non_empty("brand"),
               text_whole_positive("supplier_id"), text_decimal_non_negative("unit_cost")],
        typed={
            "product_id": lambda: whole_number("product_id"),
            "supplier_id": lambda: whole_number("supplier_id"),
            "unit_cost": lambda: decimal_number("unit_cost"),
        },
    )


def _sorted_rules(contract: Contract) -> list[Rule]:
    return sorted(contract.rules, key=lambda r: r.field)


def error_fields(contract: Contract) -> Column:
    """Sorted names of the failing fields; empty when the row is valid."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(r.fails(), F.lit(True)), F.lit(r.field)) for r in _sorted_rules(contract)
    ]))


def error_details(contract: Contract) -> Column:
    """One (field, message) struct per failing field, sorted by field."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(r.fails(), F.lit(True)),
               F.struct(F.lit(r.field).alias("field"), F.lit(r.message).alias("message")))
        for r in _sorted_rules(contract)
    ]))


def with_defaults(df: DataFrame, contract: Contract) -> DataFrame:
    for name, default in contract.defaults.items():
        df = df.withColumn(name, default())
    return df


def check(df: DataFrame, contract: Contract) -> DataFrame:
    """Every input row, defaults applied, plus ``error_fields``."""
    return with_defaults(df, contract).withColumn("error_fields", error_fields(contract))


def quarantine_envelope(rejected: DataFrame, contract: Contract, run_id: str,
                        quarantined_at: dt.datetime | str,
                        record_columns: Sequence[str] | None = None) -> DataFrame:
    """Wrap rejected rows: raw record as JSON (nulls kept), errors, contract, run, time."""
    cols = list(record_columns or [c for c in rejected.columns if c != "error_fields"])
    stamp = as_instant(quarantined_at).isoformat()
    return rejected.select(
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                 "timestampFormat": JSON_TIMESTAMP}).alias("raw_record"),
        error_details(contract).alias("errors"),
        F.lit(contract.name).alias("contract"),
        F.lit(run_id).alias("pipeline_run_id"),
        F.lit(stamp).alias("quarantined_at"),
    )


def validate_split(df: DataFrame, contract: Contract, run_id: str,
                   quarantined_at: dt.datetime | str,
                   passthrough: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (valid, quarantined); every row lands on exactly one side.

    Valid rows keep the contract's fields (typed and defaulted), the
    ``passthrough`` columns, and ``pipeline_run_id`` = ``run_id``. Rejected
    rows become quarantine envelopes.
    """
    record_columns = [c for c in df.columns]
    checked = check(df, contract)
    ok = F.size("error_fields") == 0
    out_cols = []
    for name in list(contract.fields) + [p for p in passthrough if p not in contract.fields]:
        if name == "pipeline_run_id":
            continue
        out_cols.append(contract.typed[name]().alias(name) if name in contract.typed
                        else F.col(name))
    valid = checked.where(ok).select(*out_cols, F.lit(run_id).alias("pipeline_run_id"))
    rejected = quarantine_envelope(checked.where(~ok), contract, run_id, quarantined_at,
                                   record_columns)
    return valid, rejected


def lineage_stamp(df: DataFrame, run_id: str) -> DataFrame:
    """Put one run id on every row of a batch (replacing any earlier one)."""
    return df.withColumn("pipeline_run_id", F.lit(run_id))


def customer_keys_from_orders(changes: DataFrame) -> DataFrame:
    """Distinct non-null customer ids referenced by the raw feed, before validation."""
    return changes.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
