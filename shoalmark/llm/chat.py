"""Format conversations with tool calls as canonical JSON.

Each message is validated and serialized independently, with its calls in topological order. Tool results are
hash-joined to calls on conversation id and call id, then placed after the calling message, in call order. No step
requires a whole conversation in a single task.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoalmark.llm.lookups import skew_aware_join
from shoalmark.llm.texts import sanitize_utf8
from shoalmark.llm.tool_schemas import (
    Schema,
    canonical_json,
    check_schema,
    matches_schema,
    parse_json,
)
from shoalmark.operators.ranking import with_row_numbers
from shoalmark.sources.scratch import materialize

MAX_RECORD_MESSAGES = 256
ROLES = ("system", "developer", "user", "assistant", "tool")
CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_RENDERED_SCHEMA = (
    "json string, call_ids array<string>, needs array<string>, problems array<string>"
)
_BATCH_ROWS = 512


def sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], bool]:
    """Return the calls in topological order, with ties broken by input order, and whether a cycle was found.

    Calls that are part of a cycle or depend on one come last, in input order.
    """
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {
            first_index_by_id[dep]
            for dep in call["depends_on"]
            if dep in first_index_by_id
        }
        for call in calls
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        ordered.append(current := heapq.heappop(ready))
        for index in dependents[current]:
            pending_deps[index].remove(current)
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    unresolved = [index for index, deps in enumerate(pending_deps) if deps]
    return [calls[index] for index in ordered + unresolved], bool(unresolved)


def _validate_call(call: dict, tools: Mapping[str, Schema], errors: set[str]) -> dict:
    """Return the call with parsed arguments, adding failures to ``errors``. Malformed JSON is kept as raw text."""
    name = call.get("name")
    arguments = call.get("arguments") or "{}"
    if name not in tools:
        errors.add("unknown_tool")
    try:
        arguments = parse_json(arguments)
    except ValueError:
        errors.add("malformed_arguments")
    else:
        if not matches_schema(arguments, tools.get(name, True)):
            errors.add("invalid_arguments")
    depends_on = sorted(set(call.get("depends_on") or ()) - {None})
    return {
        "id": call.get("id"),
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def _render_message(message: dict, tools: Mapping[str, Schema]) -> tuple:
    """Return a message's JSON, ordered call ids, dependencies on calls in earlier messages, and validation errors."""
    errors = set() if message["role"] in ROLES else {"unknown_role"}
    calls, has_cycle = sort_calls_topologically(
        [_validate_call(call or {}, tools, errors) for call in message["calls"] or ()]
    )
    if has_cycle:
        errors.add("dependency_cycle")
    call_ids = [call["id"] for call in calls]
    record = {"role": message["role"], "content": message["text"]}
    if calls:
        record["tool_calls"] = calls
    if message["answers"] is not None:
        record["tool_call_id"] = message["answers"]
    if None in call_ids or (message["role"] == "tool" and message["answers"] is None):
        errors.add("missing_call_id")
    external_deps = {dep for call in calls for dep in call["depends_on"]} - set(
        call_ids
    )
    return canonical_json(record), call_ids, sorted(external_deps), sorted(errors)


def _render_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Render each message and add the sort key ``place``: turn (nulls last), then a content hash as tiebreaker."""
    rendered_type = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(rendered_type)

    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS).to_pylist()
                yield pa.array(
                    [_render_message(message, tools) for message in rows], arrow_type
                )

    def column_or_null(name: str, sql_type: str) -> Column:
        return col(name) if name in messages.columns else lit(None).cast(sql_type)

    tool_call_id = column_or_null("tool_call_id", "string").alias("answers")
    calls = column_or_null("tool_calls", CALLS_TYPE).alias("calls")
    message = struct("role", sanitize_utf8("text").alias("text"), calls, tool_call_id)
    # Wrap the id in a struct to get a null-safe join and grouping key.
    conv_key = struct("conv_id").alias("chat")
    df = messages.select(
        conv_key,
        "turn",
        tool_call_id,
        arrow_udf(render, rendered_type)(message).alias("rendered"),
    )
    sort_key = struct(
        isnull("turn").alias("no_turn"), "turn", xxhash64("rendered.json").alias("tie")
    )
    return df.select("chat", sort_key.alias("place"), "answers", "rendered.*")


def _build_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, lit(name)) for name, condition in conditions.items()))
    )


def _validate_call_ids(messages: DataFrame) -> DataFrame:
    """Return one row per conversation and call id, with its first ``call``, result count and validation errors."""
    calls = messages.select("chat", "place", posexplode("call_ids").alias("rank", "id"))
    references = (
        calls.select("chat", "id", struct("place", "rank").alias("call"))
        .unionByName(
            messages.selectExpr("chat", "answers AS id", "place AS result"),
            allowMissingColumns=True,
        )
        .unionByName(
            messages.selectExpr("chat", "explode(needs) AS id", "place AS need"),
            allowMissingColumns=True,
        )
    )
    n_calls = count("call")
    n_results = count("result")
    first_call = F.min("call")
    errors = _build_flags(
        duplicate_call_id=n_calls > 1,
        duplicate_result=n_results > 1,
        orphan_result=(n_results > 0) & (n_calls == 0),
        unanswered_call=(n_calls > 0) & (n_results == 0),
        unmet_dependency=(count("need") > 0)
        & ((n_calls == 0) | (F.min("need") < first_call.place)),
    )
    grouped = references.where(isnotnull("id")).groupBy(
        struct("chat", "id").alias("link")
    )
    return grouped.agg(
        first_call.alias("call"), n_results.alias("n_results"), errors.alias("problems")
    )


def _summarize(messages: DataFrame, call_summary: DataFrame) -> DataFrame:
    """Return the message ``count`` and distinct ``problems`` for each conversation."""
    combined = messages.selectExpr("chat", "problems", "1 AS n")
    combined = combined.union(call_summary.selectExpr("link.chat", "problems", "0"))
    combined = combined.select(
        "chat", "n", posexplode_outer("problems").alias("number", "problem")
    )
    return combined.groupBy("chat").agg(
        F.sum(when(col("number") > 0, 0).otherwise(col("n"))).alias("count"),
        sort_array(collect_set("problem")).alias("problems"),
    )


def _split_conversations(
    messages: DataFrame, message_counts: DataFrame, max_messages: int
) -> DataFrame:
    """Add a ``part`` index. Only oversized conversations need row numbers, which are computed across many tasks."""
    oversized = materialize(message_counts.where(col("count") > max_messages))
    if oversized.isEmpty():
        return messages.withColumn("part", lit(0).cast("long"))
    joined = skew_aware_join(messages, oversized, "chat", "count", "left")
    numbered = with_row_numbers(
        joined.where(isnotnull("count")), "number", ["order"], by=["chat"]
    )
    chunked = numbered.withColumn(
        "part", floor((col("number") - 1) / max_messages)
    ).drop("number")
    return (
        joined.where(isnull("count"))
        .withColumn("part", lit(0))
        .unionByName(chunked)
        .drop("count")
    )


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    max_messages: int = MAX_RECORD_MESSAGES,
) -> DataFrame:
    """Return records with ``conv_id``, ``part``, ``json``, ``n_messages``, ``n_calls``, ``problems`` and ``valid``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``; ``tool_calls`` (see ``CALLS_TYPE``) and
    ``tool_call_id`` are optional, and other columns are ignored. ``tools`` maps each tool name to the JSON Schema of
    its arguments. Conversations longer than ``max_messages`` are split into records numbered by ``part`` from 0.

    No message is dropped. Duplicate rows are kept, null text is treated as empty, null turns sort last, and rows with
    a null ``conv_id`` form one conversation. Results are matched to the first call with their id; unmatched results
    stay at their own turn. In every record, ``problems`` lists the validation errors of the whole conversation:
    ``unknown_role``, ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``, ``dependency_cycle``,
    ``unmet_dependency``, ``missing_call_id``, ``duplicate_call_id``, ``duplicate_result``, ``orphan_result`` and
    ``unanswered_call``.
    """
    for schema in tools.values():
        check_schema(schema)
    rendered = materialize(_render_messages(messages, dict(tools)), compression="zstd")
    call_summary = materialize(_validate_call_ids(rendered))

    content = rendered.select(
        "chat", "place", "answers", "json", size("call_ids").alias("n_calls")
    )
    results = content.where(isnotnull("answers")).withColumn(
        "link", struct("chat", col("answers").alias("id"))
    )
    joined = skew_aware_join(
        results,
        call_summary.drop("problems").hint("shuffle_hash"),
        "link",
        "n_results",
        "left",
    )
    sort_key = struct(
        coalesce("call.place", "place"), coalesce("call.rank", lit(-1)), "place"
    ).alias("order")
    combined = content.where(isnull("answers")).unionByName(
        joined, allowMissingColumns=True
    )
    summary = materialize(_summarize(rendered, call_summary))
    parts = _split_conversations(
        combined.select("chat", sort_key, "json", "n_calls"),
        summary.drop("problems"),
        max_messages,
    )

    # Union the validation errors in as one extra row per group, so the message text is shuffled only once.
    part_numbers = explode(
        sequence(lit(0), floor((col("count") - 1) / max_messages))
    ).alias("part")
    df = parts.unionByName(
        summary.select("chat", part_numbers, "problems"), allowMissingColumns=True
    )
    messages_json = array_join(
        sort_array(collect_list(struct("order", "json"))).json, ","
    )
    records = df.groupBy("chat", "part").agg(
        concat(lit('{"messages":['), messages_json, lit("]}")).alias("json"),
        count("json").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.max("problems").alias("problems"),
    )
    return records.select(
        "chat.conv_id", *records.columns[1:], (size("problems") == 0).alias("valid")
    )
