"""Read listing messages that the strict decoding refuses, where their meaning is clear.

Beyond what :mod:`hedonic.functions.json_codec` accepts:

* an array that holds just one object counts as that object;
* a field without a member of its exact name takes the last member whose name
  differs only in case;
* in INT and DOUBLE fields, a string that holds just a JSON number counts as
  that number;
* an INT may be written with a decimal point or exponent if it is whole and fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.json_codec import NUMBER_TEXT, decode_member, parse_messages, payload_text
from hedonic.schema import DECLARED_TYPES

_LONE_ELEMENT = r"(?s)^[ \t\n\r]*\[(.*)\][ \t\n\r]*$"


def lone_object_text(text: Column) -> Column:
    """The text inside the brackets of an array, else the text itself."""
    return F.when(text.rlike(_LONE_ELEMENT), F.regexp_extract(text, _LONE_ELEMENT, 1)).otherwise(text)


def _member(name: str) -> Column:
    """The object's member of that name, or else the last one of its ``_names`` that differ only in case."""
    alike = F.try_element_at(F.filter("_names", lambda n: F.lower(n) == name), F.lit(-1))
    chosen = F.when(F.array_contains("_names", name), F.lit(name)).otherwise(alike)
    return F.variant_get(F.col("_obj"), F.concat(F.lit("$['"), chosen, F.lit("']")), "variant")


def _unquoted(member: Column) -> Column:
    """The number that a string member holds; any other member as it is."""
    text = F.when(F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string"))
    return F.when(text.rlike(rf"\A{NUMBER_TEXT}\z"), F.try_parse_json(text)).otherwise(member)


def _whole_number(member: Column) -> Column:
    """A number member as INT if it is whole and fits, however it is written; else null."""
    kind, text = F.schema_of_variant(member), F.variant_get(member, "$", "string")
    value = F.try_variant_get(member, "$", "double")
    plain = F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))
    return F.when((kind == "BIGINT") | kind.startswith("DECIMAL"), plain).when((kind == "DOUBLE") & (value == F.rint(value)), value.try_cast("int"))


def decode_leniently(messages: DataFrame, keep: list[str], fields: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """``keep`` columns and the listing ``fields``; what cannot be read is null, and every row stays."""
    texts = messages.withColumn("_payload", lone_object_text(payload_text(F.col(value_col))))
    parsed = parse_messages(texts, keep, "_payload").withColumn("_names", F.json_object_keys("_text"))
    found = parsed.select(*keep, "_text", "_names", *[_member(name).alias(f"_m_{name}") for name in fields])
    decoded = []
    for name in fields:
        member, kind = F.col(f"_m_{name}"), DECLARED_TYPES[name]
        if kind == "INT":
            value = _whole_number(_unquoted(member))
        elif kind == "DOUBLE":
            number = _unquoted(member)
            value = decode_member(F.col("_text"), number, F.schema_of_variant(number), name, kind)
        else:
            spelled = [decode_member(F.col("_text"), member, F.schema_of_variant(member), n, kind) for n in (name, f"(?i:{name})")]
            value = F.when(F.array_contains("_names", name), spelled[0]).otherwise(spelled[1])
        decoded.append(value.alias(name))
    return found.select(*keep, *decoded)
