"""JSON Schema validation using Spark's variant functions.

The supported keywords, at any depth, are ``type``, ``enum``, ``minimum``, ``maximum``,
``required``, ``properties``, ``additionalProperties`` and ``items``. Use
:func:`find_unsupported_constraints` to detect any other constraints in a schema.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_keys,
    rint,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from railclock.llm.columns import let

NODES_SCHEMA = "array<struct<path: string, value: variant, schema: variant>>"
MEMBERS_SCHEMA = "map<string, variant>"

CHECKED_KEYWORDS = frozenset(
    "type enum minimum maximum required properties additionalProperties items".split()
)

# These keywords do not affect validation, and neither do extensions prefixed with ``x-``.
ANNOTATIONS = frozenset(
    "$schema $id $anchor $comment $defs definitions title description default examples deprecated"
    " readOnly writeOnly format contentEncoding contentMediaType".split()
)

# Maps the first character of a JSON value to its type. Any other value is a number.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json_strict(text: Column) -> Column:
    """Parse one JSON value as a variant, or null on bad syntax, duplicate keys or trailing data.

    Converting it back to JSON gives sorted keys, no whitespace and no redundant escapes or zeros.
    """
    # Spark ignores trailing data after a top-level value, so wrap the value in an array.
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]"))).try_cast(
        "array<variant>"
    )
    return let(wrapped, lambda values: when(size(values) == 2, values[0]))


def schema_depth(schema: Mapping) -> int:
    """Return the number of nesting levels a schema can constrain."""
    subschemas = [*schema.get("properties", {}).values()]
    subschemas += [schema.get("items"), schema.get("additionalProperties")]
    return 1 + max(
        (schema_depth(child) for child in subschemas if isinstance(child, Mapping)),
        default=0,
    )


def find_unsupported_constraints(schema: object, path: str) -> Iterator[str]:
    """Yield the paths, under ``path``, of constraints that :func:`find_violations` ignores."""
    if not isinstance(schema, Mapping):
        if schema is not True:
            yield path
        return
    for keyword, value in schema.items():
        keyword_path = f"{path}.{keyword}"
        if keyword == "properties":
            for name, subschema in value.items():
                yield from find_unsupported_constraints(
                    subschema, f"{keyword_path}.{name}"
                )
        elif keyword == "items" or (
            keyword == "additionalProperties" and value is not False
        ):
            yield from find_unsupported_constraints(value, keyword_path)
        elif keyword not in CHECKED_KEYWORDS | ANNOTATIONS and not keyword.startswith(
            "x-"
        ):
            yield keyword_path


def find_violations(value: Column, schema: Column, depth: int) -> Column:
    """Validate a variant breadth-first, returning messages such as ``$.limit is out of range``."""

    def make_state(nodes: Column, violations: Column) -> Column:
        violations = violations.cast("array<string>")
        return struct(
            nodes.cast(NODES_SCHEMA).alias("nodes"), violations.alias("found")
        )

    def validate_level(state: Column, _: Column) -> Column:
        violations = concat(
            state["found"], flatten(transform(state["nodes"], _node_violations))
        )
        return make_state(flatten(transform(state["nodes"], _children)), violations)

    initial_state = make_state(array(_make_node(lit("$"), value, schema)), array())
    return aggregate(sequence(lit(1), lit(depth)), initial_state, validate_level)[
        "found"
    ]


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{keyword}", data_type)


def _as_json(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))


def _concat_non_null(*arrays: Column) -> Column:
    return flatten(array_compact(array(*arrays)))


def _children(node: Column) -> Column:
    """Return nodes for the object members or array elements that have a subschema."""

    def make_member_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _get_keyword(node, "properties", MEMBERS_SCHEMA), entry["key"]
        )
        schema = coalesce(
            property_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_element_node(value: Column, index: Column) -> Column:
        path = format_string("%s[%d]", node["path"], index)
        return _make_node(path, value, _get_keyword(node, "items", "variant"))

    members = transform(
        map_entries(node["value"].try_cast(MEMBERS_SCHEMA)), make_member_node
    )
    elements = transform(node["value"].try_cast("array<variant>"), make_element_node)
    return F.filter(
        _concat_non_null(members, elements), lambda child: child["schema"].isNotNull()
    )


def _node_violations(node: Column) -> Column:
    """Return a node's own violations, without validating its children."""

    def format_property_violations(names: Column, message: str) -> Column:
        template = f"%s.%s {message}"
        return transform(
            names, lambda name: format_string(template, node["path"], name)
        )

    def validate_value(json_text: Column) -> Column:
        type_map = create_map(
            *(lit(item) for pair in TYPE_BY_FIRST_CHAR.items() for item in pair)
        )
        json_type = coalesce(
            try_element_at(type_map, left(json_text, lit(1))), lit("number")
        )
        number = json_text.try_cast("double")
        # Read as a string so one substring check handles both a single type and a list of types.
        allowed_types = _get_keyword(node, "type", "string")
        matches_integer = allowed_types.contains("integer") & (
            number == rint(number)
        ).eqNullSafe(True)
        enum_values = transform(_get_keyword(node, "enum", "array<variant>"), _as_json)
        below_minimum = number < _get_keyword(node, "minimum", "double")
        checks = {
            "has the wrong type": ~(
                allowed_types.contains(json_type) | matches_integer
            ),
            "is not a listed value": ~array_contains(enum_values, json_text),
            "is out of range": below_minimum
            | (number > _get_keyword(node, "maximum", "double")),
        }
        messages = (
            when(is_violated, format_string(f"%s {message}", node["path"]))
            for message, is_violated in checks.items()
        )
        return array_compact(array(*messages))

    actual_keys = map_keys(node["value"].try_cast(MEMBERS_SCHEMA))
    declared_keys = _concat_non_null(
        map_keys(_get_keyword(node, "properties", MEMBERS_SCHEMA))
    )
    forbids_additional = ~_get_keyword(node, "additionalProperties", "boolean")
    return _concat_non_null(
        let(_as_json(node["value"]), validate_value),
        format_property_violations(
            array_except(_get_keyword(node, "required", "array<string>"), actual_keys),
            "is missing",
        ),
        when(
            forbids_additional,
            format_property_violations(
                array_except(actual_keys, declared_keys), "is not allowed"
            ),
        ),
    )
