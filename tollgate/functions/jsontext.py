"""Expressions over JSON text.

``parse_object`` parses a text once with a declared schema; the result is null unless the
text is exactly one JSON object, so the same parse decides that and gives the values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end_of_text"


def parse_object(text: Column, schema: T.StructType = T.StructType()) -> Column:
    """The text's JSON object read with ``schema``; null for anything but one JSON object.

    The text is read as the first of two elements of an array, the second being a mark.  A second
    object, text behind the closing brace, a bracket that closes the array early, single quotes
    and bare NaN all leave an array without the mark in second and last place.
    """
    fields = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), T.ArrayType(fields), _STRICT)

    def alone(found: Column) -> Column:
        marked = (F.size(found) == 2) & F.get(found, F.lit(1))[_END].isNotNull()
        first = F.get(found, F.lit(0))
        return F.when(marked, first.dropFields(_END) if schema.fields else first)

    return F.get(F.transform(F.array(listed), alone), F.lit(0))


def number(text: Column) -> Column:
    """The number that a text holds; null for others, also for forms such as ``12d`` or ``0x1p3``."""
    odd = text.contains("x") | text.contains("X")
    for suffix in "dDfF":
        odd = odd | text.endswith(suffix)
    return F.when(~odd, text.try_cast("double"))


def mark_bare_values(text: Column) -> Column:
    """JSON text whose bare field values (numbers, true, false) have become strings behind a mark.

    Parsed as strings they then stand as they were written; see ``written_value``.  A bare value
    follows the colon behind a key.  A string that starts with a colon isn't taken for one, since the
    quote before that colon doesn't end a text.
    """
    return F.regexp_replace(text, r'"(?<=[^\\\s:,\[{]")(\s*+:\s*+)'
                            r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)(?=\s*[,}])",
                            '"$1"' + r"\\u0000" + '$2"')


def written_value(text: Column) -> Column:
    """A field of an object parsed from marked text: as written, booleans as True and False, null for an empty one."""
    bare = F.substring(text, F.lit(2), F.length(text))
    return (F.when(text.startswith("\0"), F.when(bare == "true", "True").when(bare == "false", "False").otherwise(bare))
            .when(text.startswith("{") | text.startswith("["), F.regexp_replace(text, r'"\\u0000([^"]*+)"', "$1"))
            .otherwise(F.nullif(text, F.lit(""))))
