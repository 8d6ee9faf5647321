"""Column expressions that type the text fields of a policy event.

Everything here is a built-in Spark expression, so typing stays inside whole-stage codegen and
never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 calendar date, optionally followed by 'T' or one space, hh:mm:ss, a fraction and a
# 'Z' or +hh:mm / -hh:mm offset. Groups: date, time, fraction, zone.
_ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

# A finite decimal number with optional sign, fraction and exponent, and nothing else.
_DECIMAL_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_event_timestamp(text: Column) -> Column:
    """Read ISO-8601 text as a UTC instant; anything else (including impossible dates) is null.

    Zoneless values are taken as UTC and digits beyond microseconds are dropped. Text without an
    offset gets an explicit one before the cast, so the result does not depend on the session time zone.
    """
    # On text of this shape, only an offset has a sign six places before the end of an instant.
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    instant = (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(zoned, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(_ISO_INSTANT), instant.try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Read a plain decimal number as a double; NaN, infinities, separators and suffixes are null."""
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(_DECIMAL_NUMBER) & finite, value)


def present(text: Column) -> Column:
    """True when a text field holds something: neither null nor the empty string."""
    return text.isNotNull() & (text != "")


# --- policy_type decoding -------------------------------------------------------------------
#
# policy_type arrives as a Python-literal or JSON object such as
#   {'type': 'auto', 'brand': "O'Dwyer & Lusk", 'telematics': False,}
# It decodes only when it is exactly one flat object literal. The shape check replaces every
# quoted string, bare literal and number by a placeholder character and matches the result
# against the grammar of a flat object. Values are then read pair by pair: on a text of that
# shape, scanning for `quoted : value` never starts inside a quoted string.
#
# The quoted-string pattern is written with possessive loops so that the regex engine does not
# recurse once per character on long free-text values.

_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
_LITERAL = r"\b(?:None|null|True|true|False|false)\b"
_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_STR, _LIT, _NUM = "\u0001", "\u0002", "\u0003"
_FLAT_OBJECT = f"^\\{{(?:{_STR}:[{_STR}{_LIT}{_NUM}](?:,{_STR}:[{_STR}{_LIT}{_NUM}])*,?)?\\}}$"
_PAIR = rf"({_QUOTED})\s*:\s*({_QUOTED}|[A-Za-z]+|{_NUMBER})"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


# Characters Python's str.strip() removes from ASCII text.
WHITESPACE = " \t\n\r\x0b\x0c"


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


# The common shape, {'type': 'auto', 'brand': 'X'} with either quote style and no quote or
# backslash inside the values, is read by one cheap pattern; only other texts need the full
# decoder. CASE WHEN evaluates the full decoder just for the rows that miss the fast path.
_SIMPLE = (
    r"""^\{\s*(['"])type\1\s*:\s*(['"])([^'"\\]*)\2\s*,"""
    r"""\s*(['"])brand\4\s*:\s*(['"])([^'"\\]*)\5\s*\}$"""
)


def policy_type_is_object(text: Column) -> Column:
    """True when the trimmed text is exactly one flat object literal."""
    shape = F.regexp_replace(_strip(text), _QUOTED, _STR)
    shape = F.regexp_replace(shape, _LITERAL, _LIT)
    shape = F.regexp_replace(shape, _NUMBER, _NUM)
    shape = F.regexp_replace(shape, r"\s+", "")
    return F.coalesce(shape.rlike(_FLAT_OBJECT), F.lit(False))


def _unquote_value(token: Column) -> Column:
    """Value of one token: quoted text unescaped, a number as written, literals null."""
    quoted = token.startswith("'") | token.startswith('"')
    number = token.rlike("^" + _NUMBER + "$")
    # JSON has no \xNN escape; the same character is \u00NN there.
    json_text = F.regexp_replace(token, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    unescaped = F.from_json(F.concat(F.lit('{"v":'), json_text, F.lit("}")), "v string", _JSON_OPTIONS)
    return (
        F.when(quoted & ~token.contains("\\"), token.substr(F.lit(2), F.length(token) - 2))
        .when(quoted, unescaped.getField("v"))
        .when(number, token)
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _object_fields(text: Column) -> Column:
    """``struct<type, brand>``: the last value stored under each key in a flat object text (None if absent)."""
    keys = F.regexp_extract_all(text, F.lit(_PAIR), 1)
    names = F.reverse(F.transform(keys, lambda k: k.substr(F.lit(2), F.length(k) - 2)))
    values = F.reverse(F.regexp_extract_all(text, F.lit(_PAIR), 2))

    def value(pairs: Column, key: str) -> Column:
        place = F.array_position(pairs.getField("names"), key).cast("int")
        token = F.when(place > 0, F.element_at(pairs.getField("values"), place))
        return _once(token, _unquote_value).alias(key)

    return _once(
        F.struct(names.alias("names"), values.alias("values")),
        lambda pairs: F.struct(value(pairs, "type"), value(pairs, "brand")),
    )


def _null_words(value: Column) -> Column:
    return F.when(~value.isin("null", "None"), value)


def decode_policy_type(text: Column) -> Column:
    """Decode policy_type text into ``struct<product_type string, brand string>``.

    Null, blank and undecodable text give two nulls; so do missing keys, None/null/boolean
    values and the strings 'null' and 'None'. A number gives its text as written. Text inside
    quotes is kept exactly.
    """

    def read(body: Column) -> Column:
        # Neither value of the common shape holds a double quote, so that quotes tell them apart: "type"brand".
        return _once(F.regexp_replace(body, _SIMPLE, '"$3"$6"'), lambda pair: F.when(
            body.startswith("{") & pair.startswith('"'),
            F.struct(
                F.substring_index(F.substring(pair, 2, 2**31 - 1), '"', 1).alias("type"),
                F.substring_index(F.substring_index(pair, '"', 3), '"', -1).alias("brand"),
            ),
        ).otherwise(F.when(policy_type_is_object(body), _object_fields(body))))

    # Callers read both fields, each of which would otherwise decode the text again.
    return _once(_once(_strip(text), read), lambda raw: F.struct(
        _null_words(raw.getField("type")).alias("product_type"),
        _null_words(raw.getField("brand")).alias("brand"),
    ))


def decode_policy_type_struct(value: Column) -> Column:
    """Same output as :func:`decode_policy_type` for a feed that already sends a struct."""
    return F.struct(
        _null_words(value.getField("type")).alias("product_type"),
        _null_words(value.getField("brand")).alias("brand"),
    )
