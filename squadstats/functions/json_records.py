"""Strict decoding of JSON text into typed records, as Column expressions.

A record text is valid when it is exactly one JSON object (nothing before or
after it but JSON white space), has exactly the expected keys, holds a JSON
string in every text field and a 32-bit integer in every integer field (a
quoted integer is accepted), and has no null outside the nullable fields.

Parsing uses Spark's VARIANT type. ``parse_json`` stops after the first value,
so text after the object is found separately: a pattern recognises the common
case of a flat object (scalar values only) in one pass, and the rare object
with nested values is scanned character by character for anything after its
closing brace.

Most records are plain: exactly the expected keys, each with a value of its
type. One pattern finds them, and they need no VARIANT.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.functions.numbers import INT_TEXT

# JSON grammar pieces (RFC 8259), written with possessive quantifiers so that
# long texts match without backtracking.
_WS = r"[ \t\n\r]*+"
JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = rf"(?:{JSON_STRING}|{_NUMBER}|true|false|null)"
_MEMBER = rf"{JSON_STRING}{_WS}:{_WS}{_SCALAR}"
_FLAT_OBJECT = rf"\{{{_WS}(?:{_MEMBER}{_WS}(?:,{_WS}{_MEMBER}{_WS})*+)?\}}"
# One object with scalar values only, and nothing else on the line.
FLAT_OBJECT_TEXT = rf"\A{_WS}{_FLAT_OBJECT}{_WS}\z"
# One array of such objects, and nothing else in the text.
FLAT_ARRAY_TEXT = rf"\A{_WS}\[{_WS}(?:{_FLAT_OBJECT}{_WS}(?:,{_WS}{_FLAT_OBJECT}{_WS})*+)?\]{_WS}\z"

# A string as above, without halves of surrogate pairs written as escapes.
_PLAIN_STRING = JSON_STRING.replace("u[0-9", "u(?![dD][89a-fA-F])[0-9")
_PLAIN_INT = r'(?:-?(?:0|[1-9][0-9]{0,8})(?![0-9.eE])|"[+-]?[0-9]{1,9}")'

# Reasons, in the order they are checked; the first that applies is reported.
REASONS = ["malformed", "unknown_key", "missing_key", "null_field", "wrong_type"]

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _nothing_after_first_value(text: Column) -> Column:
    """True when no character other than JSON white space follows the first
    complete value. Strings are blanked first so their brackets do not count."""
    blanked = F.regexp_replace(text, JSON_STRING, '""')
    chars = F.split(blanked, "")
    start = F.struct(
        F.lit(0).alias("depth"),
        F.lit(False).alias("closed"),
        F.lit(False).alias("extra"),
    )

    def step(acc: Column, ch: Column) -> Column:
        opening = ch.isin("{", "[")
        closing = ch.isin("}", "]")
        blank = ch.isin(" ", "\t", "\n", "\r")
        new_depth = (
            F.when(opening, acc["depth"] + 1)
            .when(closing, acc["depth"] - 1)
            .otherwise(acc["depth"])
        )
        return F.when(
            acc["closed"],
            F.struct(
                acc["depth"].alias("depth"),
                F.lit(True).alias("closed"),
                (acc["extra"] | ~blank).alias("extra"),
            ),
        ).otherwise(
            F.struct(
                new_depth.alias("depth"),
                (closing & (new_depth == 0)).alias("closed"),
                acc["extra"].alias("extra"),
            )
        )

    return ~F.aggregate(chars, start, step)["extra"]


def _single_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one JSON object."""
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    return (
        F.when(text.isNull(), F.lit(False))
        .when(text.rlike(FLAT_OBJECT_TEXT), parsed.isNotNull())
        .when(parsed.isNull() | ~is_object, F.lit(False))
        .otherwise(_nothing_after_first_value(text))
    )


def _plain_text(fields: list[str], int_fields: set[str], nullable_fields: set[str]) -> str:
    """Pattern of a flat object with as many members as ``fields``, all of them
    known keys with a value of the right type."""
    kinds: dict[str, list[str]] = {}
    for f in fields:
        value = _PLAIN_INT if f in int_fields else _PLAIN_STRING
        kinds.setdefault(f"(?:{value}|null)" if f in nullable_fields else value, []).append(f)
    member = "|".join(rf'"(?:{"|".join(names)})"{_WS}:{_WS}{value}' for value, names in kinds.items())
    more = rf"(?:,{_WS}(?:{member}){_WS}){{{len(fields) - 1}}}"
    return rf"\A{_WS}\{{{_WS}(?:{member}){_WS}{more}\}}{_WS}\z"


def _with_plain_records(
    df: DataFrame, text: Column, fields: list[str], int_fields: set[str], nullable_fields: set[str]
) -> DataFrame:
    """Adds ``_dplain``, the record of a plain text, and ``_dtext``, any other text."""
    strings = ", ".join(f"`{f}` string" for f in fields)
    is_plain = text.rlike(_plain_text(fields, int_fields, nullable_fields))
    staged = _stage(df, {"_dread": F.when(is_plain, F.from_json(text, strings))})
    # With as many members as fields, none is there twice if none is missing.
    complete = F.col("_dread").isNotNull()
    for f in fields:
        there = F.col("_dread")[f].isNotNull()
        complete = complete & (there | text.contains(f'"{f}":') if f in nullable_fields else there)
    values = [F.col("_dread")[f].try_cast("int" if f in int_fields else "string").alias(f) for f in fields]
    staged = _stage(staged.withColumn("_dcomplete", complete), {"_dplain": F.when(F.col("_dcomplete"), F.struct(*values))})
    return _stage(staged, {"_dtext": F.when(F.col("_dplain").isNull(), text)}).drop("_dread", "_dcomplete")


def _int_ok(kind: Column, value: Column) -> Column:
    """A JSON integer in 32-bit range, or a JSON string holding one."""
    as_long = F.try_variant_get(value, "$", "long")
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "BIGINT", as_long.between(INT32_MIN, INT32_MAX))
        .when(kind == "STRING", as_text.rlike(INT_TEXT) & as_text.try_cast("int").isNotNull())
        .otherwise(F.lit(False))
    )


def _stage(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds ``columns`` behind a one-row generator.

    Later expressions refer to these columns many times; the generator keeps
    the optimizer from substituting their definitions into every reference
    (and into filters pushed below them), so each is computed once per row.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def decode_objects(
    df: DataFrame,
    fields: list[str],
    int_fields: Iterable[str] = (),
    nullable_fields: Iterable[str] = (),
    unknown_keys: str = "fail",
    text_col: str | None = "line",
    parsed_col: str | None = None,
    reason_col: str = "_reason",
    record_col: str = "_record",
) -> DataFrame:
    """Adds ``reason_col`` and ``record_col`` for the JSON object in ``text_col``.

    ``reason_col`` is null for a valid object and otherwise the first of
    ``REASONS`` that applies; ``record_col`` is the struct of ``fields`` (null
    when the object is invalid). ``unknown_keys="ignore"`` accepts keys outside
    ``fields``. With ``parsed_col`` (a VARIANT) instead of ``text_col`` the value
    is only required to be an object; its enclosing text is checked elsewhere.

    Each stage is its own projection over named columns, so every text is
    parsed once however many fields refer to it.
    """
    if unknown_keys not in ("fail", "ignore"):
        raise ValueError("unknown_keys must be 'fail' or 'ignore'")
    int_fields = set(int_fields)
    nullable_fields = set(nullable_fields)
    temp = ["_dv", "_dshape", "_dm", "_dval", "_dkind"]

    if parsed_col is None:
        plain = F.col("_dplain")
        temp += ["_dplain", "_dtext"]
        text = F.col("_dtext")
        staged = _with_plain_records(df, F.col(text_col), fields, int_fields, nullable_fields)
        staged = _stage(staged, {"_dv": F.try_parse_json(text)})
        shape = _single_object(text, F.col("_dv"))
    else:
        plain = F.lit(None)
        staged = df.withColumn("_dv", F.col(parsed_col))
        shape = F.coalesce(F.schema_of_variant("_dv").startswith("OBJECT"), F.lit(False))
    staged = _stage(
        staged,
        {
            "_dshape": shape,
            "_dm": F.when(shape, F.try_variant_get("_dv", "$", "map<string,variant>")),
        },
    )
    staged = _stage(
        staged, {"_dval": F.struct(*[F.element_at("_dm", F.lit(f)).alias(f) for f in fields])}
    )
    staged = _stage(
        staged,
        {"_dkind": F.struct(*[F.schema_of_variant(F.col("_dval")[f]).alias(f) for f in fields])},
    )

    expected = F.array(*[F.lit(f) for f in fields])
    keys = F.map_keys("_dm")
    unknown = F.size(F.array_except(keys, expected)) > 0
    missing = F.lit(False)
    for f in fields:
        missing = missing | F.col("_dval")[f].isNull()
    null_field = F.lit(False)
    for f in fields:
        if f not in nullable_fields:
            null_field = null_field | (F.col("_dkind")[f] == "VOID")
    wrong_type = F.lit(False)
    for f in fields:
        kind = F.col("_dkind")[f]
        ok = _int_ok(kind, F.col("_dval")[f]) if f in int_fields else kind == "STRING"
        if f in nullable_fields:
            ok = (kind == "VOID") | ok
        wrong_type = wrong_type | ~ok

    reason = F.when(plain.isNotNull(), F.lit(None)).when(~F.col("_dshape"), F.lit("malformed"))
    if unknown_keys == "fail":
        reason = reason.when(unknown, F.lit("unknown_key"))
    reason = (
        reason.when(missing, F.lit("missing_key"))
        .when(null_field, F.lit("null_field"))
        .when(wrong_type, F.lit("wrong_type"))
    )
    staged = _stage(staged, {reason_col: reason})

    values = [
        F.try_variant_get(F.col("_dval")[f], "$", "int" if f in int_fields else "string").alias(f)
        for f in fields
    ]
    record = F.coalesce(plain, F.when(F.col(reason_col).isNull(), F.struct(*values)))
    staged = staged.withColumn(record_col, record)
    return staged.drop(*temp)
