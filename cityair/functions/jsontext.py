"""Typed fields of JSON messages.

Spark's JSON reader keeps the fields it could read from a truncated document and ignores what follows
one. So a message is read as the first of two elements of an array: only if the second one, an end mark, is found
in its place was the message one whole object. Each message is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "<end>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, schema: T.StructType, options: dict[str, str] | None = None) -> Column:
    """The fields of a text that is one complete, well-formed JSON object and nothing else; else null.

    Of repeated keys the last one counts. A field whose value does not fit its type is null.
    """
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.BooleanType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]')), elements, {**_STRICT, **(options or {})})
    # As the argument of a function, the parsed array is used three times and made once.
    return F.get(F.transform(F.array(parsed), lambda e: F.when((F.size(e) == 2) & F.get(e, 1)[END], F.get(e, 0))), 0)


def json_number(value: Column) -> Column:
    """A decoded number; null for NaN and infinity, which JSON has only as text."""
    return F.when(F.abs(value) < float("inf"), value)


def json_scalar_text(value: Column, text: Column, name: str) -> Column:
    """A decoded text field of the flat object `text`; null if the field holds an object or array."""
    nested = (value.startswith("{") | value.startswith("[")) & text.rlike(rf'"{name}"\s*:\s*[\[{{]')
    return F.when(~nested, value)
