"""Quote payloads: the JSON text carried by each stream record.

A payload looks like ``{"prices": [{"instrument", "time", "bid", "ask"}, ...]}``.
Only the first element of ``prices`` is a quote; later elements and extra
fields are ignored.  A payload is classified by the first rule it breaks:

* ``malformed_json``  not a JSON object (truncated text and the empty string included)
* ``no_prices``       the object has no ``prices`` key (e.g. an API error object)
* ``empty_prices``    ``prices`` is null, empty or not an array
* ``bad_quote``       a field is missing, ``time`` is not an integer, or a price is not finite above 0

Pairs are checked later (``not_usd_pair``), when quotes are converted to USD.
Leaf fields are read as raw text so that a time given as a JSON number or
string, and a price given as ``NaN`` or ``"NaN"``, are all seen as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numbers import positive_finite

QUOTE_FIELDS = "instrument STRING, time STRING, bid STRING, ask STRING"

# One parse serves well-formed payloads: prices as an array of quote objects.
_FAST_SCHEMA = f"ARRAY<STRUCT<prices: ARRAY<STRUCT<{QUOTE_FIELDS}>>, end: STRING>>"

# Spark's JSON reader ignores what follows the first value.  A text is therefore read as the first element of an
# array with a second one behind it, which is found only if the text is one value and nothing else.
_END = "after the text"

# An integer number of epoch microseconds.
_INTEGER_TIME = r"^-?[0-9]{1,19}\z"


def is_json_object(text: Column) -> Column:
    """True when text is one JSON object (surrounding whitespace allowed)."""
    return _whole_object(text).isNotNull()


def _before_end(text: Column, schema: str) -> Column:
    """The JSON object in ``text`` read with an array schema; null when anything else follows it."""
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"end": "{_END}"}}]')), schema)
    # The parse stands in this expression once, so it runs once.
    whole = F.filter(F.array(both), lambda x: (F.size(x) == 2) & (F.try_element_at(x, F.lit(2))["end"] == _END))
    return F.try_element_at(F.try_element_at(whole, F.lit(1)), F.lit(1))


def _whole_object(text: Column) -> Column:
    """The text's keys and raw values when it is one JSON object, else null."""
    return _before_end(text, "ARRAY<MAP<STRING,STRING>>")


def first_quote_fast(data: Column) -> Column:
    """The first element of ``prices`` when the payload is well formed, else null.

    One JSON parse; it reads every payload whose ``prices`` is an array of
    objects (or nulls).
    """
    return F.try_element_at(_before_end(data, _FAST_SCHEMA).getField("prices"), F.lit(1))


def parse_payload(data: Column, fast_first: Column | None = None) -> Column:
    """Classify a payload and pull out its first quote.

    Returns ``struct<structural string, quote struct<instrument, time, bid,
    ask>>`` where ``structural`` is null when the payload has a first price
    element, else the reason (``malformed_json``, ``no_prices`` or
    ``empty_prices``).  ``fast_first`` is :func:`first_quote_fast` of
    ``data``, when already computed.

    Payloads the fast parse cannot read are parsed as a map, which tells a
    missing ``prices`` key from a null one and keeps array elements of any
    JSON type; CASE evaluates that branch only for those rows.
    """
    fast_first = first_quote_fast(data) if fast_first is None else fast_first
    obj = _whole_object(data)
    prices = F.from_json(F.try_element_at(obj, F.lit("prices")), "ARRAY<STRING>")
    n_prices = F.coalesce(F.size(prices), F.lit(0))
    general = (
        F.when(obj.isNull(), F.lit("malformed_json"))
        .when(~F.map_contains_key(obj, F.lit("prices")), F.lit("no_prices"))
        .when(n_prices < 1, F.lit("empty_prices"))
    )
    slow_first = F.from_json(F.try_element_at(prices, F.lit(1)), QUOTE_FIELDS)
    fast = fast_first.isNotNull()
    return F.struct(
        F.when(fast, F.lit(None).cast("string")).otherwise(general).alias("structural"),
        F.when(fast, fast_first).otherwise(slow_first).alias("quote"),
    )


def parsed_payloads(df: DataFrame, data: str = "data", name: str = "_payload") -> DataFrame:
    """``df`` with a column ``name`` holding :func:`parse_payload` of its ``data`` column.

    Each parse is produced by a generator over a one-element array, so it
    is a computed column rather than an expression: later filters on the
    verdict cannot be folded back into the scan and re-parse the JSON, and
    each payload is parsed once.
    """
    fast = df.select("*", F.explode(F.array(first_quote_fast(F.col(data)))).alias("_fast"))
    full = fast.select("*", F.explode(F.array(parse_payload(F.col(data), F.col("_fast")))).alias(name))
    return full.drop("_fast")


def quote_columns(parsed: Column) -> list[Column]:
    """Expand a ``parse_payload`` struct into checked quote columns.

    Gives ``has_first_price``, ``reason`` (null when the quote is good),
    ``instrument``, ``time_us``, ``bid`` and ``ask``.
    """
    structural = parsed.getField("structural")
    q = parsed.getField("quote")
    time_text = q.getField("time")
    time_us = F.when(time_text.rlike(_INTEGER_TIME), time_text.try_cast("bigint"))
    bid = q.getField("bid").try_cast("double")
    ask = q.getField("ask").try_cast("double")
    instrument = q.getField("instrument")
    good = (
        instrument.isNotNull() & time_us.isNotNull()
        & F.coalesce(positive_finite(bid), F.lit(False))
        & F.coalesce(positive_finite(ask), F.lit(False))
    )
    reason = F.when(structural.isNotNull(), structural).when(~good, F.lit("bad_quote"))
    return [
        structural.isNull().alias("has_first_price"),
        reason.alias("reason"),
        F.when(reason.isNull(), instrument).alias("instrument"),
        F.when(reason.isNull(), time_us).alias("time_us"),
        F.when(reason.isNull(), bid).alias("bid"),
        F.when(reason.isNull(), ask).alias("ask"),
    ]


def canonical_json(text: Column) -> Column:
    """JSON text re-serialised on one line: whitespace outside strings removed.

    Keys keep their order and numbers and strings keep their exact spelling,
    so the result parses to the same JSON value.  Null when text is not JSON or
    goes on after the value.  Possessive repeats keep long strings off the stack.
    """
    squeezed = F.regexp_replace(text, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\r\n]+', "$1")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "string").isNull()
    return F.when(whole, squeezed)
