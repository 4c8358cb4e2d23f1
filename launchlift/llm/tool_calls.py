"""Linking tool calls to their results in chat logs.

Calls and results meet in a join on their identifier. Each call gets its place in the chain of calls that
build on each other, its arguments are checked against the tool's schema, and call and result become one
canonical JSON text: sorted keys, no spare white space.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.llm.components import saved

#: How a JSON type is named by Spark's variant schema.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}
KEY = ["conv_id", "call_id"]


@dataclass(frozen=True)
class Parameter:
    """One argument of a tool: its JSON type and whether a call must give it."""

    type: str
    required: bool = True


def argument_errors(name: Column, arguments: Column, schemas: Mapping[str, Mapping[str, Parameter]]) -> Column:
    """Array of what is wrong with a call's arguments (JSON text); empty if they fit the tool's schema."""
    parsed = F.try_parse_json(arguments)
    kind = F.schema_of_variant(parsed)
    keys = F.json_object_keys(arguments)
    errors = F.array(F.lit("unknown tool"))
    for tool, parameters in schemas.items():
        found = [
            F.when(~F.forall(keys, lambda k: k.isin(list(parameters))), F.lit("unknown argument"))
        ]
        for key, parameter in parameters.items():
            type_ = F.schema_of_variant(F.try_variant_get(parsed, f"$['{key}']", "variant"))
            missing = F.lit(f"missing {key}") if parameter.required else F.lit(None)
            found.append(
                F.when(~F.array_contains(keys, key), missing).when(
                    ~F.coalesce(type_.rlike(f"^{JSON_TYPES[parameter.type]}$"), F.lit(False)),
                    F.lit(f"{key} is no {parameter.type}"),
                )
            )
        errors = F.when(name == tool, F.array_compact(F.array(*found))).otherwise(errors)
    return F.when(F.coalesce(kind.startswith("OBJECT"), F.lit(False)), errors).otherwise(
        F.array(F.lit("arguments are no JSON object"))
    )


def chain_depths(calls: DataFrame) -> DataFrame:
    """Depth of each call below the first call of its chain; null on a circle.

    ``calls`` has one row per key with ``after``, the call that it builds on. Every round doubles the
    distance that a call looks back, so a chain of n calls takes about log2(n) rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("steps"))
    state = saved(
        calls.join(known, ["conv_id", "after"], "left").select(
            *KEY,
            F.when(F.col("steps").isNotNull(), F.col("after")).alias("up"),
            F.coalesce("steps", F.lit(0)).cast("long").alias("depth"),
        )
    )
    reach, total = 1, state.count()
    while reach <= total and not state.where("up is not null").isEmpty():
        above = state.select(
            "conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more")
        )
        state = saved(
            state.join(above, ["conv_id", "up"], "left").select(
                *KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            )
        )
        reach *= 2
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Parameter]]
) -> DataFrame:
    """Links calls to results and returns one row per call, and per result that belongs to none.

    ``calls``: ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON text) and ``after``, the
    call whose result this one uses, or null. ``results``: ``conv_id``, ``call_id``, ``turn`` and
    ``content``. Identifiers count within a conversation. Returned: ``conv_id``, ``call_id``, ``turn``,
    ``depth`` (reading by depth and turn never puts a call before one that it builds on), ``errors`` and
    ``json``. Of several results with one identifier the earliest counts, and each different one is
    reported as repeated. Identical calls are one call, and different ones with one identifier are each
    reported as repeated. Nulls in an identifier match nothing. Other columns are not read.
    """
    keyed = "conv_id is not null and call_id is not null"
    calls = saved(calls.select(*KEY, "turn", "name", "arguments", "after").distinct())
    heads = calls.where(keyed).groupBy(*KEY).agg(F.min("after").alias("after"), F.count("*").alias("n_calls"))
    depths = chain_depths(heads.select(*KEY, "after")).join(heads.select(*KEY, "n_calls"), KEY)
    first = results.where(keyed).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    linked = calls.join(depths, KEY, "left").join(first, KEY, "left")
    broken = F.array_compact(
        F.array(
            F.when(F.col("call_id").isNull() | F.col("conv_id").isNull(), F.lit("no identifier")),
            F.when(F.col("n_calls") > 1, F.lit("repeated identifier")),
            F.when(F.col("n_calls").isNotNull() & F.col("depth").isNull(), F.lit("circular calls")),
            F.when(F.col("result").isNull(), F.lit("no result")),
            F.when(F.col("result.turn") < F.col("turn"), F.lit("result before call")),
        )
    )
    parsed = F.try_parse_json("arguments")
    canonical = F.struct(
        parsed.alias("arguments"),
        F.col("call_id").alias("id"),
        "name",
        F.col("result.content").alias("result"),
    )
    columns = [*KEY, "turn", "content"]
    matched = results.select(*columns).join(first.join(heads.select(*KEY), KEY), KEY)
    repeated = matched.where(~F.struct("turn", "content").eqNullSafe(F.col("result"))).select(*columns).distinct()
    orphans = results.select(*columns).join(heads.select(*KEY), KEY, "left_anti")
    unlinked = orphans.withColumn("error", F.lit("no call")).unionByName(
        repeated.withColumn("error", F.lit("repeated result"))
    ).select(
        *KEY,
        "turn",
        F.lit(None).cast("long").alias("depth"),
        F.array("error").alias("errors"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))).alias("json"),
    )
    return linked.select(
        *KEY,
        "turn",
        "depth",
        F.concat(broken, argument_errors(F.col("name"), F.col("arguments"), schemas)).alias("errors"),
        F.to_json(canonical).alias("json"),
    ).unionByName(unlinked)
