"""Column functions that turn listing-message text into typed records and back.

Decoding follows a strict contract, stricter than ``from_json``:

* The text must be exactly one JSON object, with nothing but white space
  around it. Anything else (invalid or truncated text, an array, a bare value,
  two objects) decodes to a record whose 21 fields are all null.
* Each field takes the member with exactly its name (case matters). Absent
  members, JSON null and members of the wrong JSON type give a null field and
  leave the other fields intact:

  - INT takes a JSON integer within 32 bits; quoted digits, a decimal point,
    an exponent or overflow give null.
  - DOUBLE takes any JSON number.
  - STRING takes a JSON string as is, white space kept, or the literal text
    of a JSON number.
  - DATE takes a ``yyyy-MM-dd`` string naming a real date.

The text is parsed once into Spark's VARIANT type, which keeps the JSON type
of every member, so all checks stay inside the JVM as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.schema import LISTING_FIELDS

_INTEGRAL = "BIGINT"
NUMBER_TEXT = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Possessive, so that a long string is matched without growing the stack.
_STRING_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# JSON white space: space, tab, line feed, carriage return.
_BLANK = r"^[ \t\n\r]*$"
_OPENS_OBJECT = r"^[ \t\n\r]*\{"


def payload_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text; null stays null and empty bytes give ''."""
    return value.cast("string")


def parsed_array(text: Column) -> Column:
    """The text parsed as the first element of an array that ends with the text's own hash, or null.

    The parser ignores what follows the first complete value. Only a text that
    is one whole value leaves the hash in second and last place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def json_object(text: Column, array: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else null; ``array`` is its :func:`parsed_array`."""
    single_object = (
        text.rlike(_OPENS_OBJECT)
        & (F.try_variant_get(array, "$[1]", "bigint") == F.xxhash64(text))
        & F.variant_get(array, "$[2]", "variant").isNull()
    )
    return F.when(single_object, F.variant_get(array, "$[0]", "variant"))


def parse_messages(df: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """``keep`` columns plus ``_text`` (the payload as text) and ``_obj`` (its parsed object or null).

    Each payload is parsed exactly once, into a column that the object check
    reads. The check sits inside a one-row generator, so filters on decoded
    fields stop above both. Of members that repeat a name the last one counts,
    which is a setting of the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = payload_text(F.col(value_col))
    parsed = df.select(*keep, text.alias("_text"), parsed_array(text).alias("_array"))
    checked = F.struct("_text", json_object(F.col("_text"), F.col("_array")).alias("_obj"))
    return parsed.select(*keep, F.inline(F.array(checked)))


def _member(obj: Column, name: str) -> Column:
    return F.variant_get(obj, f"$['{name}']", "variant")


def _member_kind(member: Column) -> Column:
    """JSON type of a member: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<…>, ARRAY<…>."""
    return F.schema_of_variant(member)


def _is_number(kind: Column) -> Column:
    return (kind == F.lit(_INTEGRAL)) | (kind == F.lit("DOUBLE")) | kind.startswith("DECIMAL")


def _as_written(text: Column, member: Column, name: str, values: str) -> Column:
    """A top-level member's value as the text spells it, or null.

    A nested object may hold a member of the same name, so of all values
    written after the name, the last one that equals the parsed member counts.
    """
    pattern = r'[{,][ \t\n\r]*"' + name + r'"[ \t\n\r]*:[ \t\n\r]*(' + values + ")"
    written = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    equal = F.filter(written, lambda v: F.to_json(F.try_parse_json(v)) == F.to_json(member))
    return F.try_element_at(equal, F.lit(-1))


def member_raw_text(text: Column, obj: Column, name: str) -> Column:
    """A top-level member's value as it is written in the text, quotes kept."""
    member = _member(obj, name)
    return F.coalesce(_as_written(text, member, name, f"{_STRING_TEXT}|{NUMBER_TEXT}|true|false"), F.to_json(member))


def decode_member(text: Column, member: Column, kind: Column, name: str, type_name: str) -> Column:
    """Decode one listing field from its member and the member's JSON type; null unless the type fits."""
    if type_name == "INT":
        return F.when(kind == F.lit(_INTEGRAL), F.try_variant_get(member, "$", "int"))
    if type_name == "DOUBLE":
        return F.when(_is_number(kind), F.try_variant_get(member, "$", "double"))
    if type_name == "STRING":
        return (
            F.when(kind == F.lit("STRING"), F.variant_get(member, "$", "string"))
            .when(kind == F.lit(_INTEGRAL), F.variant_get(member, "$", "string"))
            .when(_is_number(kind), _as_written(text, member, name, NUMBER_TEXT))
        )
    if type_name == "DATE":
        as_text = F.variant_get(member, "$", "string")
        return F.when(
            (kind == F.lit("STRING")) & as_text.rlike(_ISO_DATE),
            F.try_to_date(as_text, "yyyy-MM-dd"),
        )
    raise ValueError(f"unsupported listing type {type_name}")


def with_members(df: DataFrame, obj_col: str = "_obj") -> DataFrame:
    """Add each listing member (``_m_<name>``) and its JSON type (``_k_<name>``) as columns."""
    members = df.select(
        "*", *[_member(F.col(obj_col), n).alias(f"_m_{n}") for n, _ in LISTING_FIELDS]
    )
    return members.select("*", *[_member_kind(F.col(f"_m_{n}")).alias(f"_k_{n}") for n, _ in LISTING_FIELDS])


def staged_decode(
    df: DataFrame, keep: list[str], text_col: str = "_text", obj_col: str = "_obj", with_any: bool = False
) -> DataFrame:
    """``keep`` columns and the 21 decoded fields, computed from staged member columns.

    With ``with_any``, a boolean ``_any`` column tells whether any field decoded to a value.
    """
    members = with_members(df, obj_col)
    decoded = members.select(
        *keep,
        *[
            decode_member(F.col(text_col), F.col(f"_m_{n}"), F.col(f"_k_{n}"), n, t).alias(n)
            for n, t in LISTING_FIELDS
        ],
    )
    if not with_any:
        return decoded
    fields = F.array(*[F.col(n).isNotNull() for n, _ in LISTING_FIELDS])
    return decoded.withColumn("_any", F.array_contains(fields, True))


def decode_listings(
    df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("msg_id",), with_any: bool = False
) -> DataFrame:
    """Decode a message column (binary or text) into the 21 listing fields, keeping every row.

    ``keep`` names the input columns carried in front of the decoded fields.
    """
    return staged_decode(parse_messages(df, list(keep), value_col), list(keep), with_any=with_any)


def reject_reason(text: Column, obj: Column, numeric: list[Column]) -> Column:
    """Why a message cannot be scored, or null when it can.

    'empty' for null, zero-byte or blank text; 'not_json_object' when the text
    is not exactly one JSON object; 'missing_feature' when any numeric model
    input decodes to null.
    """
    missing = F.lit(False)
    for c in numeric:
        missing = missing | c.isNull()
    return (
        F.when(text.isNull() | text.rlike(_BLANK), F.lit("empty"))
        .when(obj.isNull(), F.lit("not_json_object"))
        .when(missing, F.lit("missing_feature"))
    )


def decode_failures(df: DataFrame, value_col: str = "value", key: str = "msg_id") -> DataFrame:
    """One row per (record, field) whose member is present and non-null but decodes to null.

    Only records holding exactly one JSON object count. ``raw`` is the member's
    value as written, quotes kept.
    """
    staged = parse_messages(df, [key], value_col)
    members = with_members(staged.where(F.col("_obj").isNotNull()))
    t, o = F.col("_text"), F.col("_obj")
    flagged = members.select(
        key, "_text", "_obj",
        *[
            (
                F.col(f"_m_{n}").isNotNull()
                & (F.col(f"_k_{n}") != F.lit("VOID"))
                & decode_member(t, F.col(f"_m_{n}"), F.col(f"_k_{n}"), n, ty).isNull()
            ).alias(f"_bad_{n}")
            for n, ty in LISTING_FIELDS
        ],
    )
    failures = [
        F.when(F.col(f"_bad_{n}"), F.struct(F.lit(n).alias("field"), member_raw_text(t, o, n).alias("raw")))
        for n, _ in LISTING_FIELDS
    ]
    exploded = flagged.select(key, F.explode(F.filter(F.array(*failures), lambda s: s.isNotNull())).alias("f"))
    return exploded.select(key, F.col("f.field").alias("field"), F.col("f.raw").alias("raw"))


def reply_struct(key: Column, prediction: Column) -> Column:
    """The reply record: key then prediction, in that order."""
    return F.struct(key.alias("id"), prediction.alias("prediction"))


def encode_reply(key: Column, prediction: Column) -> Column:
    """JSON reply text: {"id": …, "prediction": …} with null members left out.

    Doubles are written as the shortest text that reads back as the same value
    (1.23456789E7 from 10^7 up or below 10^-3, else 221900.0); NaN and the
    infinities are written as strings.
    """
    return F.to_json(reply_struct(key, prediction))
