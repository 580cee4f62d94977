"""Format conversations with tool calls as canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, each
with an ``id``, a ``name``, ``arguments`` as JSON text and a ``depends_on`` list of IDs, or it
may be a tool result that references its call by ``tool_call_id``.

Results are hash-joined to their calls on conversation and call ID. Messages are ordered by turn.
Within a message, calls are topologically sorted into dependency layers, and each layer is followed
by its results, regardless of where they were logged. Every result therefore follows its call, and
every call follows the results it depends on. Only built-in Spark functions are used.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    inline,
    lit,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from railclock.frames import union_all
from railclock.llm.columns import let, null_to_empty
from railclock.llm.json_schema import (
    parse_json_strict,
    schema_depth,
    find_unsupported_constraints,
    find_violations,
)
from railclock.llm.relational import skew_aware_lookup_join, add_row_index, stored

ROLES = ("system", "user", "assistant", "tool")
TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_PER_PART = 1_000


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_messages``, ``problems`` and ``json`` per conversation.

    ``tools`` maps each tool name to the JSON Schema of its arguments. The output is compact
    ``{"messages":[...]}`` JSON with sorted keys. A conversation with more than
    ``messages_per_part`` entries is split across rows, so it does not have to fit in one task.

    No rows are dropped; validation errors are listed in ``problems``. An orphaned result stays at
    its own turn, and results for a duplicate ID follow its first call. Null text becomes empty, a
    null role becomes ``unknown``, and null turns sort last. Ties within a turn are broken by a
    content hash, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Empty input produces no rows, and extra columns are ignored.

    Schemas may use ``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``,
    ``additionalProperties``, ``items`` and annotations. Anything else raises a ``ValueError``,
    because invalid arguments would otherwise pass validation silently.
    """
    unsupported = [
        path
        for name, schema in tools.items()
        for path in find_unsupported_constraints(schema, name)
    ]
    if unsupported:
        raise ValueError(
            f"tool schemas have parts that cannot be checked: {', '.join(unsupported)}"
        )
    normalised = _normalise_messages(messages)
    message_layers = normalised.filter("NOT is_result").select(
        "*", inline(_topological_layers(col("tool_calls")))
    )
    results = normalised.filter("is_result").withColumn(
        "call", _call_key(col("tool_call_id"))
    )
    call_summary = stored(_summarize_tool_calls(message_layers, results))
    entries = union_all(
        [
            _build_message_entries(message_layers, tools),
            _build_result_entries(results, call_summary),
            _build_call_error_entries(call_summary),
        ]
    )
    sorted_json = sort_array(collect_list(struct("place", "json")))["json"]
    return (
        _assign_parts(entries, normalised, messages_per_part)
        .groupBy("conv_id", "part")
        .agg(
            count("json").alias("n_messages"),
            sort_array(array_distinct(flatten(collect_list("problems")))).alias(
                "problems"
            ),
            format_string('{"messages":[%s]}', array_join(sorted_json, ",")).alias(
                "json"
            ),
        )
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    def col_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in messages.columns else lit(None)).cast(data_type)

    calls = coalesce(
        array_compact(col_or_null("tool_calls", TOOL_CALLS_SCHEMA)),
        array().cast(TOOL_CALLS_SCHEMA),
    )
    call_id = col_or_null("tool_call_id", "string")
    sort_key = struct(
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        xxhash64("role", "text", calls, call_id).alias("tie_break"),
    )
    is_result = (call_id.isNotNull() | col("role").eqNullSafe("tool")) & (
        size(calls) == 0
    )
    return messages.select(
        "conv_id",
        sort_key.alias("moment"),
        coalesce("role", lit("unknown")).alias("role"),
        null_to_empty("text").alias("content"),
        calls.alias("tool_calls"),
        call_id.alias("tool_call_id"),
        is_result.alias("is_result"),
    )


def _topological_layers(calls: Column) -> Column:
    """Topologically sort a message's calls into layers. Calls blocked by a cycle form the last.

    A message without calls has one empty layer.
    """

    def make_state(layers: Column, pending: Column) -> Column:
        return struct(
            layers.cast(f"array<{TOOL_CALLS_SCHEMA}>").alias("layers"),
            pending.alias("waiting"),
        )

    def extract_layer(acc: Column, _: Column) -> Column:
        pending = acc["waiting"]

        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call["depends_on"], pending["id"]).eqNullSafe(True)

        def append_layer(ready: Column) -> Column:
            updated = make_state(
                array_append(acc["layers"], ready), F.filter(pending, is_blocked)
            )
            return when(size(ready) > 0, updated).otherwise(acc)

        return let(F.filter(pending, lambda call: ~is_blocked(call)), append_layer)

    def finalise_layers(acc: Column) -> Column:
        layers, blocked = acc["layers"], acc["waiting"]
        needs_extra_layer = (size(blocked) > 0) | (size(layers) == 0)
        return transform(
            when(needs_extra_layer, array_append(layers, blocked)).otherwise(layers),
            lambda layer, index: struct(
                index.alias("layer"),
                layer.alias("calls"),
                (index == size(layers)).alias("in_cycle"),
            ),
        )

    return aggregate(calls, make_state(array(), calls), extract_layer, finalise_layers)


def _call_key(call_id: Column) -> Column:
    return struct("conv_id", call_id.alias("id"))


def _entry_position(layer: Column | int, slot: Column | int) -> Column:
    """Build an entry's sort key. A layer's message takes slot 0, followed by its results."""
    return struct("moment", lit(layer).alias("layer"), lit(slot).alias("slot"))


def _format_errors(subject: Column, checks: Mapping[str, Column]) -> Column:
    """Return an array with a ``subject: error`` message for each error condition that is true."""
    errors = (
        when(failed, format_string(f"%s: {error}", subject))
        for error, failed in checks.items()
    )
    return array_compact(array(*errors))


def _summarize_tool_calls(message_layers: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate call counts, result counts and first occurrences by conversation and call ID."""
    calls = message_layers.select("*", posexplode("calls").alias("index", "made"))
    origin = struct(
        _entry_position(col("layer"), col("index") + 1).alias("place"), "made.name"
    )
    deps = calls.select("conv_id", "moment", explode("made.depends_on").alias("id"))
    references = [
        calls.select(_call_key(col("made.id")).alias("call"), origin.alias("origin")),
        results.select("call", col("moment").alias("answered_at")),
        deps.select(
            _call_key(col("id")).alias("call"), col("moment").alias("needed_at")
        ),
    ]
    all_references = (
        references[0].unionByName(references[1], True).unionByName(references[2], True)
    )
    return all_references.groupBy("call").agg(
        F.min("origin").alias("origin"),
        count("origin").alias("calls"),
        F.min("answered_at").alias("answered_at"),
        count("answered_at").alias("results"),
        F.min("needed_at").alias("needed_at"),
    )


def _build_message_entries(
    message_layers: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    schemas = parse_json(lit(json.dumps(tools))).cast("map<string, variant>")
    depth = max(map(schema_depth, tools.values()), default=1)

    def validate_call(call: Column) -> Column:
        def validate_parsed(arguments: Column) -> Column:
            schema = try_element_at(schemas, call["name"])
            checks = {
                "unknown tool": schema.isNull(),
                "arguments are not JSON": arguments.isNull(),
                "dependency cycle": col("in_cycle"),
            }
            violations = when(
                arguments.isNotNull(), find_violations(arguments, schema, depth)
            )
            schema_errors = transform(
                violations, lambda error: format_string("%s: %s", call["id"], error)
            )
            problems = concat(
                _format_errors(call["id"], checks), coalesce(schema_errors, array())
            )
            output_args = coalesce(arguments, call["arguments"].cast("variant")).alias(
                "arguments"
            )
            output_call = struct(
                output_args, call["id"].alias("id"), call["name"].alias("name")
            )
            return struct(output_call.alias("written"), problems.alias("problems"))

        return let(parse_json_strict(call["arguments"]), validate_parsed)

    message = struct(
        when(col("layer") == 0, col("content")).otherwise("").alias("content"),
        "role",
        when(size("checked") > 0, col("checked.written")).alias("tool_calls"),
    )
    role_errors = _format_errors(
        col("role"), {"unknown role": ~col("role").isin(*ROLES)}
    )
    return message_layers.withColumn(
        "checked", transform("calls", validate_call)
    ).select(
        "conv_id",
        _entry_position(col("layer"), 0).alias("place"),
        to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        concat(role_errors, flatten("checked.problems")).alias("problems"),
    )


def _build_result_entries(results: DataFrame, call_summary: DataFrame) -> DataFrame:
    matched_calls = call_summary.filter(
        "calls > 0 AND results > 0 AND call.id IS NOT NULL"
    )
    lookup = matched_calls.select("call", "origin", "results").hint("shuffle_hash")
    joined = skew_aware_lookup_join(
        results, lookup, "call", uses="results", spread_by="moment", how="left"
    )
    message = struct(
        "content", "origin.name", lit("tool").alias("role"), "tool_call_id"
    )
    return joined.select(
        "conv_id",
        coalesce("origin.place", _entry_position(0, 0)).alias("place"),
        to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        array().cast("array<string>").alias("problems"),
    )


def _build_call_error_entries(call_summary: DataFrame) -> DataFrame:
    """Build error-only entries for missing, duplicate or unmatched IDs and invalid dependencies."""
    checks = {
        "missing id": "call.id IS NULL",
        "repeated call id": "calls > 1",
        "repeated result": "results > 1",
        "call without a result": "calls > 0 AND results = 0",
        "result without a call": "calls = 0 AND results > 0",
        "needed but never called": "calls = 0 AND needed_at IS NOT NULL",
        "needed before it is called": "needed_at < origin.place.moment",
    }
    problems = _format_errors(
        col("call.id"), {error: expr(condition) for error, condition in checks.items()}
    )
    sort_key = coalesce("origin.place.moment", "answered_at", "needed_at")
    return (
        call_summary.withColumns({"moment": sort_key, "problems": problems})
        .filter(size("problems") > 0)
        .select(
            "call.conv_id",
            _entry_position(0, 0).alias("place"),
            lit(None).alias("json"),
            "problems",
        )
    )


def _assign_parts(entries: DataFrame, messages: DataFrame, part_size: int) -> DataFrame:
    """Add a ``part`` column, indexing only the conversations that may exceed ``part_size``."""
    # Upper bound: a message yields an entry and an error per call, plus an error per dependency.
    num_deps = size(flatten(array_compact("tool_calls.depends_on")))
    max_entries = F.sum(2 * greatest(size("tool_calls"), lit(1)) + num_deps).alias(
        "entries"
    )
    sizes = messages.groupBy(col("conv_id").alias("long_id")).agg(max_entries)
    long_convs = stored(sizes.filter(col("entries") > part_size))
    first_part = lit(0).cast("long")
    if long_convs.isEmpty():
        return entries.withColumn("part", first_part)
    entries = stored(entries)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    long_entries = entries.join(long_convs, is_long, "left_semi")
    indexed = add_row_index(long_entries, "part", ["conv_id"], ["place", "json"])
    short_entries = entries.join(long_convs, is_long, "left_anti").withColumn(
        "part", first_part
    )
    return short_entries.unionByName(
        indexed.withColumn("part", expr(f"part div {part_size}"))
    )
