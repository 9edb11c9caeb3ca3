"""Serialise chat logs with tool use as canonical JSON, with every tool call followed by its result.

Input logs store calls in the order they were written and results in arrival order. This module sorts each message's
calls topologically, validates them against their tool schemas, and hash-joins results to them on the call id. No step
collects a whole conversation, so conversations of any length are distributed across tasks.

Linking and ordering operate on identifiers only. Texts and arguments are keyed by message digest and joined back in
a single join once every message has been assigned a position.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dawncast.llm.batches import to_numpy
from dawncast.llm.frames import skewed_join
from dawncast.llm.json_schema import (
    Schema,
    to_canonical_json,
    parse,
    require_supported,
    iter_violations,
)
from dawncast.session import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"

_PLANNED_CALL_SCHEMA = (
    "struct<id: string, name: string, needs: array<string>, problems: array<string>>"
)
_CALL_PLAN_SCHEMA = f"struct<calls: array<{_PLANNED_CALL_SCHEMA}>, calls_json: string>"
_DIGEST_BYTES = 16


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return each conversation's messages in training order: ``conv_id``, ``position``, ``role``, ``problems``, ``json``.

    ``messages`` must match ``MESSAGES_SCHEMA``. A message with role ``tool`` is the result of the call referenced by
    its ``tool_call_id``. ``tools`` maps each tool name to the JSON Schema of its arguments. A message with calls is
    followed by one tool message per call, dependencies first and otherwise in input order. ``call_no`` numbers these
    from 1 and is 0 elsewhere. Invalid records are not dropped; they are flagged in the tool message's ``problems``:

    - ``unknown_tool``, ``malformed_arguments``, or ``invalid_arguments:<path>:<keyword>``;
    - ``cyclic_dependency``, or ``unknown_dependency`` on a call that is in neither this nor an earlier message;
    - ``duplicate_call_id`` for all but the first call with an id, and ``missing_result``; both have null content;
    - ``duplicate_result`` for all but the first result of a call, and ``orphan_result``; neither is reordered.

    Duplicate rows are removed. Rows with a null ``conv_id`` form one conversation, null turns sort first, and ties on
    turn are broken by message hash. Null roles and texts are serialised as null, and null identifiers never match.
    Long texts are not truncated, extra columns are ignored, and empty input gives an empty result.
    """
    for schema in tools.values():
        require_supported(schema)
    plan_type = to_arrow_type(DataType.fromDDL(_CALL_PLAN_SCHEMA))

    @arrow_udf(_CALL_PLAN_SCHEMA)
    def plan_calls_udf(calls: pa.Array) -> pa.Array:
        plans = (
            plan_calls(message_calls, tools) if message_calls else []
            for message_calls in calls.to_pylist()
        )
        return pa.array([(plan, _calls_as_json(plan)) for plan in plans], plan_type)

    df = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    digest = substring(unhex(sha2(to_json(struct("*")), 256)), 1, _DIGEST_BYTES).alias(
        "digest"
    )
    df = df.withColumn("message", struct("turn", digest)).withColumn(
        "plan", plan_calls_udf("tool_calls")
    )
    df = materialize(
        df.select("conv_id", "message", "role", "tool_call_id", "text", "plan.*")
    )
    contents = df.select(_source(), "text", "calls_json").dropDuplicates(["source"])
    entries = _with_positions(
        _build_message_entries(materialize(df.drop("text", "calls_json").distinct())),
        ["message", "step"],
    )
    return entries.join(contents, "source", "left").select(
        "conv_id",
        "position",
        (col("step") + 1).alias("call_no"),
        "role",
        coalesce(array_compact("problems"), array()).alias("problems"),
        arrow_udf(_serialise, "string")(
            struct("role", "text", "calls_json", "call_id", "name")
        ).alias("json"),
    )


def build_transcripts(linked_messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate the output of :func:`link_tool_calls` into one canonical JSON object per ``conv_id`` and ``part``.

    Conversations longer than ``max_messages`` are split into parts, but results stay in the same part as their calls.
    Each part also reports ``n_messages``, ``n_tool_messages`` and its distinct ``problems``.
    """
    parts = linked_messages.groupBy(
        "conv_id",
        floor((col("position") - col("call_no")) / max_messages).alias("part"),
    )
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return parts.agg(
        count("*").alias("n_messages"),
        count_if(col("role") == "tool").alias("n_tool_messages"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "json"
        ),
    )


def plan_calls(calls: Sequence[dict | None], tools: Mapping[str, Schema]) -> list[dict]:
    """Return one message's calls in topological order, with canonical arguments and their external dependency ids.

    Ties between ready calls are broken by input order. Calls that are in a cycle, or depend on one, come last.
    """
    calls = [call for call in calls if call is not None]
    index_by_id = {
        call["id"]: index
        for index, call in reversed(list(enumerate(calls)))
        if call["id"] is not None
    }
    dependencies = [sorted(set(call["depends_on"] or ()) - {None}) for call in calls]
    dependents = defaultdict(list)
    in_degree = [0] * len(calls)
    for index, call_ids in enumerate(dependencies):
        for call_id in filter(index_by_id.__contains__, call_ids):
            dependents[index_by_id[call_id]].append(index)
            in_degree[index] += 1
    order = []
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)

    plan = []
    for index in order + [index for index, degree in enumerate(in_degree) if degree]:
        call = calls[index]
        arguments, problems = _check_arguments(
            call["arguments"], tools.get(call["name"])
        )
        problems += ["cyclic_dependency"] if in_degree[index] else []
        external_deps = [
            call_id for call_id in dependencies[index] if call_id not in index_by_id
        ]
        plan.append(
            call
            | {"arguments": arguments, "needs": external_deps, "problems": problems}
        )
    return plan


def _check_arguments(text: str | None, schema: Schema | None) -> tuple[str, list[str]]:
    """Validate and canonicalise arguments. Missing ones become an empty object and malformed ones a JSON string."""
    problems = ["unknown_tool"] if schema is None else []
    try:
        arguments = parse(text or "{}")
    except ValueError:
        return to_canonical_json(text), [*problems, "malformed_arguments"]
    return to_canonical_json(arguments), problems or [
        f"invalid_arguments:{violation}"
        for violation in iter_violations(arguments, schema)
    ]


def _calls_as_json(plan: Sequence[dict]) -> str | None:
    """Return the calls as a canonical JSON array, or None if there are none. Arguments must already be canonical."""
    calls = (
        f'{{"arguments":{c["arguments"]},"id":{to_canonical_json(c["id"])},"name":{to_canonical_json(c["name"])}}}'
        for c in plan
    )
    return f"[{','.join(calls)}]" if plan else None


def _call_key(call_id_col: str) -> Column:
    return struct("conv_id", col(call_id_col).alias("call_id")).alias("key")


def _source() -> Column:
    return col("message.digest").alias("source")


def _build_message_entries(metadata: DataFrame) -> DataFrame:
    """Build one row per output message, with its sort key (``message``, ``step``) and content join key (``source``)."""
    is_result = col("role").eqNullSafe("tool")
    results = metadata.where(is_result).select(_call_key("tool_call_id"), "message")
    non_tool_messages = metadata.where(~is_result)
    calls = non_tool_messages.select(
        "conv_id", "message", posexplode("calls").alias("step", "call")
    )
    calls = calls.select(_call_key("call.id"), "message", "step", "call")
    links = materialize(_join_first_calls_and_results(calls, results))
    return (
        non_tool_messages.select(
            "conv_id", "message", lit(-1).alias("step"), "role", _source()
        )
        .unionByName(_build_tool_responses(calls, links), allowMissingColumns=True)
        .unionByName(_find_unmatched_results(results, links), allowMissingColumns=True)
    )


def _join_first_calls_and_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call key. Both sides are pre-aggregated so that heavily reused ids cannot cause join fan-out."""

    def aggregate_by_key(df: DataFrame, kind: str, sort_key: Column) -> DataFrame:
        first = F.min(when(isnotnull("key.call_id"), sort_key))
        return df.groupBy("key").agg(
            first.alias(f"first_{kind}"), count("*").alias(f"n_{kind}s")
        )

    first_calls = aggregate_by_key(calls, "call", struct("message", "step"))
    return first_calls.hint("shuffle_hash").join(
        aggregate_by_key(results, "result", col("message")), "key", "full"
    )


def _build_tool_responses(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Build one tool message per call."""
    surrogate_key = concat(
        "message.digest", col("step").cast("string").cast("binary")
    ).alias("place")
    dependencies = calls.select(
        surrogate_key, "key.conv_id", "message", explode("call.needs").alias("needed")
    )
    dependencies = dependencies.select("place", "message", _call_key("needed"))
    is_unknown = coalesce(col("first_call.message") >= col("message"), lit(True))
    unknown_deps = (
        skewed_join(dependencies, links.select("key", "first_call"), ["key"])
        .where(is_unknown)
        .groupBy("place")
        .count()
    )

    result_lookup = links.select(
        "key", "first_call", col("first_result.digest").alias("answer")
    )
    is_duplicate = coalesce(col("first_call") != struct("message", "step"), lit(False))
    link_problems = array(
        when(isnotnull("count"), "unknown_dependency"),
        when(is_duplicate, "duplicate_call_id").when(
            isnull("answer"), "missing_result"
        ),
    )
    # A call without a result falls back to its surrogate key, which matches no content and avoids null-key skew.
    source = coalesce(when(~is_duplicate, col("answer")), "place")
    return (
        skewed_join(
            calls,
            result_lookup,
            ["key"],
            sizes=links.withColumnRenamed("n_calls", "count"),
        )
        .select("*", surrogate_key)
        .join(unknown_deps, "place", "left")
        .select(
            "key.*",
            "message",
            "step",
            lit("tool").alias("role"),
            source.alias("source"),
            "call.name",
            concat("call.problems", link_problems).alias("problems"),
        )
    )


def _find_unmatched_results(results: DataFrame, links: DataFrame) -> DataFrame:
    """Return orphan and duplicate results, which are not linked to any call."""
    is_orphan = isnull("first_call")
    invalid_links = links.where(is_orphan | (col("n_results") > 1)).withColumnRenamed(
        "n_results", "count"
    )
    unmatched = skewed_join(
        results, invalid_links, ["key"], sizes=invalid_links, how="inner"
    )
    unmatched = unmatched.where(is_orphan | (col("first_result") != col("message")))
    problem = when(is_orphan, "orphan_result").otherwise("duplicate_result")
    message_columns = {"step": lit(-1), "role": lit("tool"), "problems": array(problem)}
    return unmatched.withColumns(message_columns).select(
        "key.*", "message", _source(), *message_columns
    )


def _with_positions(entries: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Number each conversation's rows from 0. Rows are range-partitioned and sorted; the window sums only row counts."""
    partitioned = (
        materialize(entries)
        .repartitionByRange("conv_id", *order_cols)
        .sortWithinPartitions("conv_id", *order_cols)
    )
    run_key = struct("conv_id", spark_partition_id().alias("range"))
    partitioned = materialize(
        partitioned.withColumns({"run": run_key, "row": monotonically_increasing_id()})
    )
    run_stats = partitioned.groupBy("run").agg(
        count("*").alias("n_rows"), F.min("row").alias("first_row")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("run.conv_id").orderBy("run.range")
    ) - col("n_rows")
    offsets = run_stats.select("run", (n_preceding - col("first_row")).alias("shift"))
    return partitioned.join(offsets, "run").withColumn(
        "position", col("row") + col("shift")
    )


def _serialise(entries: pa.Array) -> pa.Array:
    def format_message(
        role: str | None,
        text: str | None,
        calls_json: str | None,
        call_id: str | None,
        name: str | None,
    ) -> str:
        # The keys are written in sorted order.
        content = f'"content":{to_canonical_json(text)}'
        if role == "tool":
            return f'{{{content},"name":{to_canonical_json(name)},"role":"tool","tool_call_id":{to_canonical_json(call_id)}}}'
        return f'{{{content},"role":{to_canonical_json(role)}' + (
            f',"tool_calls":{calls_json}}}' if calls_json else "}"
        )

    return pa.array(map(format_message, *map(to_numpy, entries.flatten())), pa.string())
