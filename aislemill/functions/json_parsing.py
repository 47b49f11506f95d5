"""Parse arbitrarily nested JSON despite the recursion limits of Spark's parser and variants.

JSON that exceeds Spark's depth limit is folded: every ``FOLD_DEPTH`` levels, the nested array or
object is validated separately and replaced with a marker object holding its URL-encoded text.
Use :func:`unfold_variant_sql` when traversing to that depth and :func:`whole_text` when serializing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser rejects JSON nested deeper than this as invalid.
MAX_PARSER_DEPTH = 1000

FOLD_DEPTH = 200

# Spark's schema inference is recursive and overflows the stack on objects that its parser still accepts.
_MAX_SCHEMA_DEPTH = 16

# Matches a quoted JSON string. Possessive quantifiers avoid a stack overflow on long strings.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# The marker object's only key. It is random to avoid collisions with feed keys, and unchanged by URL encoding.
_FOLD_MARKER = "folded_3b9e71c4d08a4f25"
_FOLD_PREFIX = f'{{"{_FOLD_MARKER}":"'


def parse_deep_json_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a variant, or null if invalid. Only overly deep JSON is folded."""
    is_deep = f"octet_length({text}) > {2 * MAX_PARSER_DEPTH} AND {_levels(text)} > {MAX_PARSER_DEPTH}"
    return f"coalesce(try_parse_json({text}), if({is_deep}, try_parse_json({_fold_json_sql(text)}), NULL))"


def unfold_variant_sql(value: str) -> str:
    """Build SQL that decodes the variant ``value`` if it is a fold marker, and otherwise returns it unchanged."""
    return f"coalesce(parse_json(url_decode(try_variant_get({value}, '$.{_FOLD_MARKER}', 'string'))), {value})"


def shallow_schema(value: str) -> Column:
    """Infer the schema of the variant ``value``, or return null if its objects are nested too deeply.

    Arrays are inferred at any depth, but folded containers within them are not expanded.
    """
    probe_type = f"{'map<string, ' * _MAX_SCHEMA_DEPTH}struct<{_FOLD_MARKER}: boolean>{'>' * _MAX_SCHEMA_DEPTH}"
    # Only an object nested below all the map levels is cast to the struct, which renders as "{null}".
    is_deep = (
        F.try_variant_get(value, "$", probe_type).cast("string").contains("{null}")
    )
    return F.when(is_deep, None).otherwise(F.schema_of_variant(value))


def whole_text(json_text: Column) -> Column:
    """Restore all folded containers in a variant's JSON text."""

    def decode_segment(segment: Column, index: Column) -> Column:
        encoded = F.substring_index(segment, '"', 1)
        suffix = F.substr(segment, F.length(encoded) + len('"}') + 1)
        return F.when(index == 0, segment).otherwise(
            F.concat(F.url_decode(encoded), suffix)
        )

    def unfold_outermost(text: Column, _: Column) -> Column:
        return F.array_join(
            F.transform(F.split(text, re.escape(_FOLD_PREFIX)), decode_segment), ""
        )

    def unfold_all(text: Column) -> Column:
        markers = F.regexp_extract_all(text, F.lit(_FOLD_MARKER), 0)
        return F.when(
            text.contains(_FOLD_MARKER), F.aggregate(markers, text, unfold_outermost)
        ).otherwise(text)

    return F.transform(F.array(json_text), unfold_all)[0]


def _levels(text: str) -> str:
    """Build SQL for the maximum nesting depth, ignoring brackets inside strings."""
    brackets = rf"regexp_extract_all(regexp_replace({text}, r'{STRING_PATTERN}|\x22(?s:.*)', ''), r'[\[\]{{}}]', 0)"
    merge_sql = "if(bracket IN ('[', '{'), array(now[0] + 1, greatest(now[0] + 1, now[1])), array(now[0] - 1, now[1]))"
    return f"aggregate({brackets}, array(0, 0), (now, bracket) -> {merge_sql})[1]"


def _fold_json_sql(text: str) -> str:
    """Build SQL that folds JSON text, yielding null if a folded container is invalid or a bracket is unclosed.

    The accumulator holds the depth, the text of the innermost open fold, and a stack of the enclosing folds' text.
    """
    tokens = rf"""regexp_extract_all({text}, r'(?:{STRING_PATTERN}|[^"\[\]{{}}]++)++|.', 0)"""
    appended = "now.text || token"
    marker = f"""if(try_parse_json({appended}) IS NULL, NULL, '{_FOLD_PREFIX}' || url_encode({appended}) || '"}}')"""

    def build_state(
        depth_delta: int, inner: str = appended, outer: str = "now.outer"
    ) -> str:
        return f"named_struct('depth', now.depth + {depth_delta}, 'text', {inner}, 'outer', {outer})"

    merge_sql = f"""CASE
        WHEN token IN ('[', '{{') AND (now.depth + 1) % {FOLD_DEPTH} = 0
            THEN {build_state(1, "token", "array(now.text) || now.outer")}
        WHEN token IN (']', '}}') AND now.depth % {FOLD_DEPTH} = 0
            THEN {build_state(-1, f"get(now.outer, 0) || {marker}", "slice(now.outer, 2, size(now.outer))")}
        WHEN token IN ('[', '{{') THEN {build_state(1)}
        WHEN token IN (']', '}}') THEN {build_state(-1)}
        ELSE {build_state(0)} END"""
    initial_state = (
        "named_struct('depth', 0, 'text', '', 'outer', cast(array() AS ARRAY<STRING>))"
    )
    return f"aggregate({tokens}, {initial_state}, (now, token) -> {merge_sql}, now -> if(now.depth = 0, now.text, NULL))"
