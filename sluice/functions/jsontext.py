"""JSON message bodies: object checks, field types and field texts.

Spark's JSON readers rewrite numbers (``1.10`` becomes ``1.1``) and, read as strings, do not
tell the string ``"[a]"`` from an array. Where that matters, :func:`parse_fields` marks every
value before the parse: a string gets a tilde at its end (``"a~"``), and a bare number, ``true``,
``false`` or ``null`` becomes a string with a tilde in front (``"~1.10"``). Few bodies need it;
the others are parsed as they are. So each value is in one of two fields: :func:`marked` gives the
marked one, and the field of the key's own name the plain one.

Every body is parsed with one more key, put in front of its last brace: the key is found at
the top only if that brace closes the whole body.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


# Standard JSON only: Spark's reader otherwise accepts single-quoted strings and NaN.
STRICT_JSON = {
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


#: The key that shows where an object ends.
END = "~end"


def _with_end(body: Column) -> Column:
    return F.regexp_replace(body, r"\}[ \t\r\n]*+\z", f',"{END}":true}}')


def parse_object(body: Column, ddl: str) -> Column:
    """``from_json`` of ``body`` with the ``ddl`` fields, for :func:`is_object`."""
    return F.from_json(_with_end(body), f"{ddl}, `{END}` boolean, {CORRUPT} string", STRICT_JSON)


def is_object(body: Column, parsed: Column) -> Column:
    """True when ``body`` is one JSON object (``parsed`` is :func:`parse_object` of it)."""
    whole = parsed.getField(END) & parsed.getField(CORRUPT).isNull() & body.rlike(r"^[ \t\r\n]*+\{")
    # an empty object has no place for one more key after a comma
    return F.coalesce(whole, F.lit(False)) | F.coalesce(body.rlike(r"^[ \t\r\n]*+\{[ \t\r\n]*+\}[ \t\r\n]*+\z"), F.lit(False))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass every row through a one-element ``inline`` so that later filters stay above the
    parse.

    Spark pushes a filter below the projection that computes its columns and substitutes
    the projected expressions into the predicate; a filter on a reject reason derived from
    a JSON parse would then parse each body again for every reference to it (dozens of
    times). Filters on the outputs of a generator cannot be pushed below it, so the parse
    runs once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


#: A string literal, or a bare value: one between a colon, comma, bracket or space and a comma
#: or closing bracket. Anything else stays as it is, so that broken JSON stays broken.
_VALUES = (
    r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    r"|(?<=[:,\[ \t\r\n])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)(?=[ \t\r\n]*+[,\]}])"
)


def _mark(text: Column) -> Column:
    # a pattern's unused group is empty, so one replacement serves both kinds of value
    return F.regexp_replace(text, _VALUES, '"$1~$2"')


def _needs_marks(body: Column, typed: Sequence[str], bare: Sequence[str], objects: Sequence[str]) -> Column:
    """True for a body that a plain parse may not read exactly: one with an escape, a number
    with a fraction or exponent, a string that begins like an array or object, a text that
    ends like a marked key, a bare value under a ``typed`` key, a string under a ``bare`` one,
    or anything but an object under an ``objects`` key."""
    s = r"[ \t\r\n]*+"
    tests = [rf':{s}"[\[{{]', r"[:,\[ \t\r\n](?:-0|-?+[0-9]++[.eE])"]
    for names, other in ((typed, r'[^"\[{]'), (bare, '"'), (objects, r"[^{]")):
        if names:
            tests.append(rf'"(?:{"|".join(re.escape(n) for n in names)})"{s}:{s}{other}')
    # one pattern after the other is faster than one with alternatives
    return reduce(or_, (body.rlike(t) for t in tests), body.contains("\\") | body.contains('~"'))


def parse_fields(
    body: Column, names: Sequence[str], typed: Sequence[str] = (), bare: Sequence[str] = (), objects: Mapping[str, Sequence[str]] | None = None
) -> Column:
    """The fields of a JSON object, plain or marked, for :func:`is_object` and the functions below.

    A bare value is told from a string only under the keys ``typed`` (mostly strings) and
    ``bare`` (mostly numbers), not under ``names``. ``objects`` gives the keys that hold an
    object, and the keys wanted from it."""
    objects = objects or {}
    parts = [f"`{n}` string, `{n}~` string" for n in (*names, *typed, *bare)]
    parts += [f"`{n}` struct<{', '.join(f'`{k}`: string' for k in inner)}>, `{n}~` string" for n, inner in objects.items()]
    typed = [*typed, *[k for inner in objects.values() for k in inner]]
    return parse_object(F.when(_needs_marks(body, typed, bare, list(objects)), _mark(body)).otherwise(body), ", ".join(parts))


def marked(parsed: Column, name: str) -> Column:
    """A marked field; null when the key is missing or the body was parsed as it is."""
    return parsed.getField(f"{name}~")


def marked_inner(parsed: Column, name: str, keys: Sequence[str]) -> Column:
    """The marked fields ``keys`` of the marked object under ``name``, for :func:`marked`."""
    v = marked(parsed, name)
    return F.when(v.startswith("{") & ~v.endswith("~"), F.from_json(v, ", ".join(f"`{k}~` string" for k in keys), STRICT_JSON))


def marked_texts(fields: Sequence[Column], text: Callable[[Column], Column]) -> Column:
    """``text`` of each marked field as one array, null for a body that was parsed as it is."""
    return F.when(F.coalesce(*fields).isNotNull(), F.transform(F.array(*fields), text))


def has_object(parsed: Column, name: str) -> Column:
    """True when the key of an object is there, whatever it holds."""
    return marked(parsed, name).isNotNull() | parsed.getField(name).isNotNull()


def is_nested(plain: Column) -> Column:
    """True for the text of an array or object in a body that was parsed as it is."""
    return plain.startswith("[") | plain.startswith("{")


def quoted(plain: Column) -> Column:
    """:func:`json_text` of a ``typed`` field in a body that was parsed as it is. Such bodies
    hold no escapes, so a string needs none either."""
    return F.when(is_nested(plain), plain).otherwise(F.concat(F.lit('"'), plain, F.lit('"')))


def string_field(parsed: Column, name: str) -> Column:
    """The text of a ``typed`` field that is a JSON string; null for any other value."""
    v, plain = marked(parsed, name), parsed.getField(name)
    return F.coalesce(F.when(v.endswith("~"), F.left(v, F.length(v) - 1)), F.when(~is_nested(plain), plain))


def bare_field(parsed: Column, name: str) -> Column:
    """The text of a ``bare`` field that is no string, array or object; null for these."""
    v, plain = marked(parsed, name), parsed.getField(name)
    return F.coalesce(F.when(v.startswith("~") & ~v.endswith("~"), F.substr(v, F.lit(2))), F.when(~is_nested(plain), plain))


def is_array(v: Column) -> Column:
    return v.startswith("[") & ~v.endswith("~")


def json_text(v: Column) -> Column:
    """Compact JSON text of a marked field: strings keep their quotes and non-ASCII letters,
    numbers are as written, a JSON null gives ``null`` and a missing key SQL null."""
    own = F.to_json(F.array(F.left(v, F.length(v) - 1)))
    inner = F.replace(F.regexp_replace(v, r'"~([-+.0-9A-Za-z]++)"', "$1"), F.lit('~"'), F.lit('"'))
    return F.when(v.endswith("~"), F.substr(own, F.lit(2), F.length(own) - 2)).when(v.startswith("~"), F.substr(v, F.lit(2))).otherwise(inner)


def plain_text(v: Column) -> Column:
    """A marked field as text: a string's own text, other values as JSON; null for a JSON
    null or a missing key."""
    return F.when(v.endswith("~"), F.left(v, F.length(v) - 1)).when(v != "~null", json_text(v))


def elements(v: Column, plain: Column) -> Column:
    """The texts of an array's elements, from the marked field or the plain one."""
    found = F.from_json(F.coalesce(v, plain), "array<string>")
    return F.transform(found, lambda e: F.when(v.isNotNull(), plain_text(e)).otherwise(e))


def unquote(text: Column) -> Column:
    """Remove every double quote."""
    return F.regexp_replace(text, '"', "")
