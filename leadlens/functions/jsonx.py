"""JSON helpers over text columns.

A payload only has content when it parses as a JSON object; arrays, scalars and truncated
text hold no keys, and neither does text with single quotes or anything after the object.
Each text is parsed once: validity, keys and members all come from that one result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the text"


def _object(col: Column, value: str = "string") -> Column:
    """The members of a text that is exactly one JSON object, as a map; null for any other text.

    The text is read as the first of two items of a list. A bracket or brace that closes too
    early, or a further value, would hide or move the second.
    """
    items = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"{_END}":0}}]')), f"array<map<string,{value}>>", _STRICT)
    return F.when((F.size(items) == 2) & F.map_contains_key(F.get(items, F.lit(1)), F.lit(_END)), F.get(items, F.lit(0)))


def _is_array(col: Column) -> Column:
    items = F.from_json(F.concat(F.lit("["), col, F.lit(f',["{_END}"]]')), "array<array<string>>", _STRICT)
    closed = F.get(F.get(items, F.lit(1)), F.lit(0)) == _END
    return F.coalesce((F.size(items) == 2) & closed & F.get(items, F.lit(0)).isNotNull(), F.lit(False))


def is_json_object(col: Column) -> Column:
    """True when the text is a valid JSON object; repeated keys are allowed."""
    return _object(col).isNotNull()


def top_level_keys(col: Column) -> Column:
    """Distinct top-level keys of an object, null when the text is not an object."""
    return F.array_distinct(F.map_keys(_object(col)))


def is_json_container(col: Column) -> Column:
    """True when the text parses as a JSON object or array (surrounding blanks allowed)."""
    opening = F.regexp_extract(col, r"^[ \t\r\n]*([\[{])", 1)
    found = F.when(opening == "{", is_json_object(col)).when(opening == "[", _is_array(col))
    return F.coalesce(found, F.lit(False))


def keep_members(col: Column, keys: list[str]) -> Column:
    """Rebuild a JSON object with only the members whose key is in `keys`.

    Values are kept as they are (nested objects, numbers, strings and JSON null). Null
    when the text is not an object or no member remains.
    """
    if not keys:
        return F.lit(None).cast("string")
    kept = F.map_filter(_object(col, "variant"), lambda k, v: k.isin(list(keys)))
    return F.when(F.size(kept) > 0, F.to_json(kept))
