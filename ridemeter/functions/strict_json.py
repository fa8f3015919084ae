"""Strict JSON object parsing that preserves the type and literal form of each value.

On its own, ``from_json`` does not distinguish ``5`` from ``"5"`` and ignores trailing text. This
reader accepts only a single well-formed object and returns each field as a *token*:

==================  ================================
JSON                token
==================  ================================
a string            a quote, then the decoded text
a number            the original numeric literal
true, false, null   the literal itself
an object or array  text that starts with { or [
absent              an empty string
==================  ================================
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.logic import let

PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SEPARATOR = "\x1f"
_TAG = "|"
# An unterminated string is consumed in one step, so matching truncated input takes linear time.
# A number in key position is left unquoted so that the parser rejects it.
_STRING_OR_NUMBER = rf'"((?:[^"\\]++|\\(?s:.))*+)"?|({_NUMBER})(?!\s*+:)'
_END_KEY = "end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps field names to their expected types: ``str``, a numeric type, or the layout of a flat object.
Layout = Mapping[str, type | Mapping[str, type]]


class JsonReader:
    """Parses the given fields of JSON objects into the intermediate column ``column``.

    ``expected`` and ``optional`` list the fields in the order and with the types that producers
    normally use. Input in exactly that layout takes a single-regex fast path, several times faster
    than the full parser used for all other input. Both paths produce the same tokens.
    """

    def __init__(self, column: str, expected: Layout, optional: Layout | None = None):
        self.column = column
        # Cache parser expressions, since building one takes longer than running a small lookup.
        self._parsers: dict[str, Column] = {}
        self._layout = {**expected, **(optional or {})}
        self._nested = {
            name: dtype
            for name, dtype in self._layout.items()
            if isinstance(dtype, Mapping)
        }
        self._paths = [
            *self._layout,
            *[
                f"{name}.{inner}"
                for name, dtype in self._nested.items()
                for inner in dtype
            ],
        ]

        optional_pattern = "".join(
            f"(?:, ?+{_build_members_pattern({name: dtype})})?"
            for name, dtype in (optional or {}).items()
        )
        self._pattern = (
            rf"^\{{{_build_members_pattern(expected)}{optional_pattern}\}}\z"
        )
        groups = [
            path
            for name in self._layout
            for path in self._paths
            if path.partition(".")[0] == name
        ]
        self._template = "".join(
            f"${groups.index(path) + 1}{_SEPARATOR}" for path in self._paths
        )

    def read(self, df: DataFrame, source_col: str) -> DataFrame:
        """Parse ``source_col`` into the intermediate column. For duplicate keys, keep the last value."""
        text = F.col(source_col)
        delimited = F.col(self.column)
        if source_col not in self._parsers:
            self._parsers[source_col] = self._parse(text)
        tokens = F.when(delimited != text, F.split(delimited, _SEPARATOR)).when(
            text.contains("}"), self._parsers[source_col]
        )
        delimited_df = df.withColumn(
            self.column, F.regexp_replace(text, self._pattern, self._template)
        )
        return delimited_df.withColumn(self.column, tokens)

    def is_object(self) -> Column:
        """Return whether the input is exactly one well-formed JSON object. If not, every token is null."""
        return F.col(self.column).isNotNull()

    def has_other_keys(self) -> Column:
        """Return whether the object has keys that are not in the reader's layout."""
        return F.get(self.column, len(self._paths)) != ""

    def token(self, path: str) -> Column:
        """Return the token for a field name or a nested path such as ``field.inner``."""
        return F.get(self.column, self._paths.index(path))

    def _parse(self, text: Column) -> Column:
        """Tokenize ``text``, tagging strings as ``"|abc"`` and numbers as ``"1.50|"`` to preserve them.

        The input is wrapped in an array and followed by an untagged sentinel that no payload can forge.
        """

        def build_token_array(members: Column, top_level: Column) -> Column:
            nested_tokens = [
                let(
                    _parse_nested_object(F.get(top_level, self._paths.index(name))),
                    lambda nested: _tokens(nested, layout),
                )
                for name, layout in self._nested.items()
            ]
            unknown_keys = F.array_except(F.map_keys(members), _tag_names(self._layout))
            return F.concat(
                top_level, *nested_tokens, F.array(F.array_join(unknown_keys, ""))
            )

        def tokenize_single_object(objects: Column) -> Column:
            members = F.get(objects, 0)
            tokens = let(
                _tokens(members, self._layout),
                lambda top_level: build_token_array(members, top_level),
            )
            return F.when(F.get(objects, 1)[_END_KEY].isNotNull(), tokens)

        tagged = F.regexp_replace(text, _STRING_OR_NUMBER, f'"$2{_TAG}$1"')
        json_array = F.concat(F.lit("["), tagged, F.lit(f',{{"{_END_KEY}":true}}]'))
        return let(
            F.from_json(json_array, "array<map<string, string>>", _STRICT),
            tokenize_single_object,
        )


def is_absent(token: Column) -> Column:
    """Return whether the field is missing from the object."""
    return token == ""


def is_null(token: Column) -> Column:
    """Return whether the field is absent or JSON null."""
    return is_absent(token) | (token == "null")


def is_string(token: Column) -> Column:
    """Return whether the field is a JSON string."""
    return token.startswith('"')


def is_number(token: Column) -> Column:
    """Return whether the field is an unquoted number. Only those start with a minus sign or a digit."""
    return token.between("-", ":")


def string_value(token: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(is_string(token), F.substr(token, F.lit(2)))


def number_value(token: Column) -> Column:
    """Return an unquoted number as a double, or null for any other type."""
    return F.when(is_number(token), token.cast("double"))


def scalar_text(token: Column) -> Column:
    """Return a string, number or boolean as text, or null for any other type."""
    return string_value(token).when(
        is_number(token) | token.isin("true", "false"), token
    )


def _build_members_pattern(layout: Layout) -> str:
    def build_value_pattern(dtype: type | Mapping) -> str:
        if isinstance(dtype, Mapping):
            return rf"(\{{){_build_members_pattern(dtype)}\}}"
        return f'("{PLAIN_TEXT})"' if dtype is str else f"({_NUMBER})"

    return ", ?+".join(
        f'"{re.escape(name)}": ?+{build_value_pattern(dtype)}'
        for name, dtype in layout.items()
    )


def _tokens(members: Column, names: Iterable[str]) -> Column:
    """Extract the tokens for ``names`` from a map of tagged members."""

    def get_last_value(name: Column) -> Column:
        def keep_last_match(acc: Column, member: Column) -> Column:
            return F.when(
                member["key"] == name, F.coalesce(member["value"], F.lit("null"))
            ).otherwise(acc)

        return F.aggregate(F.map_entries(members), F.lit(""), keep_last_match, untag)

    def untag(tagged: Column) -> Column:
        string_token = F.concat(F.lit('"'), F.substr(tagged, F.lit(2)))
        return F.when(tagged.startswith(_TAG), string_token).otherwise(
            F.rtrim(tagged, F.lit(_TAG))
        )

    return F.transform(_tag_names(names), get_last_value)


def _tag_names(names: Iterable[str]) -> Column:
    return F.lit([_TAG + name for name in names])


def _parse_nested_object(tagged: Column) -> Column:
    """Parse a nested object into a map. Return an empty map for any other value."""
    return F.when(
        tagged.startswith("{"), F.from_json(tagged, "map<string, string>")
    ).otherwise(F.create_map())
