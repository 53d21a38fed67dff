"""Strict JSON object decoding.

Spark's JSON reader stops after the first value, so ``{"a":1} junk`` would
parse.  Wrapping the text as ``[<text>,{}]`` and asking for an array of
objects makes the reader check what follows the object: a valid document
gives an array of exactly two objects, while trailing garbage, a torn text,
a scalar or an array gives null or a different length.  A text that closes
that array itself, such as ``{"a":1},{}] junk``, is caught by a second parse
as a member of an object; only texts that hold ``}]`` need it.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def as_text(value: Column) -> Column:
    """Bytes as UTF-8 text; bytes that are not valid UTF-8 give null."""
    return F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))


# RFC 8259 JSON only: Spark's reader accepts single quotes and NaN unless told not to.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(",{}]"))


def _first_of_pair(arr: Column, element_type: str) -> Column:
    """Element 0 of an array that holds exactly two elements, else null.

    Written as one fold so that ``arr`` (a JSON parse) appears once in the
    plan and is evaluated once per row.
    """
    start = F.struct(F.lit(0).alias("n"), F.lit(None).cast(element_type).alias("first"))
    return F.aggregate(
        arr, start,
        lambda acc, x: F.struct((acc["n"] + 1).alias("n"),
                                F.when(acc["n"] == 0, x).otherwise(acc["first"]).alias("first")),
        lambda acc: F.when(acc["n"] == 2, acc["first"]))


def _closes_early(text: Column) -> Column:
    """True for a text that would end the wrapping array before its own end."""
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"w":1}')), "w int", STRICT)["w"]
    # Hardly any message holds a bracket, so the cheap search spares most of them the pattern.
    return text.contains("]") & text.rlike(r"\}\s*\]") & F.coalesce(member != 1, F.lit(True))


def parse_object(text: Column, schema: str) -> Column:
    """The members of a text that is exactly one JSON object, as a struct.

    ``schema`` is the DDL of the struct.  Null unless the whole text is one
    JSON object (white space around it is allowed).  A member of the wrong
    JSON type gives a null field without affecting the others.
    """
    parsed = _first_of_pair(F.from_json(_wrapped(text), f"array<struct<{schema}>>", STRICT), f"struct<{schema}>")
    return F.when(~_closes_early(text), parsed)


def object_members(text: Column) -> Column:
    """All members of a text that is exactly one JSON object, as text.

    A string member gives its content and any other value its JSON text.
    Null unless the whole text is one JSON object.
    """
    parsed = _first_of_pair(F.from_json(_wrapped(text), "array<map<string,string>>", STRICT), "map<string,string>")
    return F.when(~_closes_early(text), parsed)


def member_is_string(text: Column, member: str) -> Column:
    """True when the top-level ``member`` of a JSON object is a JSON string.

    The text parse gives numbers and strings alike as text, so the JSON type
    is read from a variant parse.  A document the variant parser refuses
    (repeated member names) counts as a string member.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{member}", "variant"))
    return F.coalesce(kind == "STRING", F.lit(True))


def is_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, false otherwise."""
    return F.coalesce(object_members(text).isNotNull(), F.lit(False))
