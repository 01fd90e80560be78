"""Link and topologically sort conversation steps without collecting a whole conversation in one task.

A *step* is a message, a tool call or a tool result. Its `place` is its position in the log: a message, then
its calls, then their results. Output is sorted by `path`, which is the step's own `place` or, if the step
depends on a later one, that step's `path` with its own `place` appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.operators.running import running
from basketlift.operators.salting import lookup_join
from basketlift.sources.scratch import materialize, materialize_table
from basketlift.sources.tally import ObservedMetrics

MESSAGE, CALL, RESULT = range(3)


def link_and_order_tool_calls(steps_df: DataFrame) -> DataFrame:
    """Return `path`, `problems` and `is_paired` for each linked call and result.

    `steps_df` must be deduplicated and have `conversation`, `place`, `call_id` and `use` (referenced call ids).
    """
    numbered_df = materialize_table(_number_call_occurrences(steps_df))
    calls_df, results_df, references_df = (
        numbered_df.filter(F.col("role") == role).selectExpr(
            "link", "nth", f"place AS {role}", *extra_columns
        )
        for role, *extra_columns in (["call"], ["result"], ["reader", "call_id"])
    )
    edges_df = materialize_table(
        lookup_join(
            references_df, calls_df, ["link", "nth"], "left", spread_by=["reader"]
        )
    )
    paired_df = calls_df.join(
        results_df.hint("shuffle_hash"), ["link", "nth"]
    ).selectExpr("call AS place", "result")

    path = F.coalesce("path", F.array("place"))
    call_struct = F.struct("place", path.alias("path"), "problems")
    result_struct = F.struct(
        F.col("result").alias("place"),
        _result_path(path, F.col("place")).alias("path"),
        F.array().cast("array<string>").alias("problems"),
    )
    return (
        paired_df.join(_resolve_call_dependencies(edges_df), "place", "full")
        .select(
            F.inline(F.array(call_struct, result_struct)),
            F.isnotnull("result").alias("is_paired"),
        )
        .filter("place IS NOT NULL")
    )


def with_prefix_sum(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Add `n_before`, the exclusive prefix sum of `n` per key, using range partitions to handle skewed keys."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    return running(partitioned_df, keys, order_by, F.col("slice"), sums=["n"])


def _number_call_occurrences(steps_df: DataFrame) -> DataFrame:
    """Assign each call, result and reference (see `role`) the join key (`link`, `nth`) of its call.

    Call ids should be unique within a conversation, but logs reuse them. The n-th result with an id matches
    the n-th call with that id. A reference resolves to the latest preceding call with that id, or to the
    first one if none precedes it.
    """
    own_ids_df = steps_df.selectExpr(
        "conversation",
        "place",
        "call_id",
        f"if(place.phase = {CALL}, 'call', 'result')",
    )
    references_df = steps_df.selectExpr(
        "conversation", "place", "explode(use) AS call_id", "'reader' AS role"
    )
    occurrences_df = (
        references_df.union(own_ids_df)
        .filter("call_id IS NOT NULL")
        .selectExpr("struct(conversation, call_id) AS link", "place", "role")
        .withColumns(
            {
                "is_result": F.expr("role = 'result'"),
                "n": F.expr("int(role != 'reader')"),
            }
        )
    )
    prefix_sums_df = with_prefix_sum(
        occurrences_df, ["link", "is_result"], ["place", "n"]
    )
    return prefix_sums_df.selectExpr(
        "link", "greatest(n_before + n - 1, 0) AS nth", "place", "role", "link.call_id"
    )


def _resolve_call_dependencies(edges_df: DataFrame) -> DataFrame:
    """Compute `path` and `problems` for each call (`reader`) that depends on the result of a `call`.

    Each iteration moves every dependent call after the results it references, so convergence takes one more
    iteration than the longest chain of deferred calls. An edge that would order a call after itself is
    reported as a cycle.
    """
    reader, call = F.col("reader"), F.col("call")
    paths_df = edges_df.select(
        reader.alias("place"), F.array(reader).alias("path")
    ).distinct()
    dependency_path = F.when(
        call.isNotNull(), _result_path(F.coalesce("path", F.array(call)), call)
    )
    is_cycle = F.exists(
        dependency_path, lambda step: step.withField("phase", F.lit(CALL)) == reader
    )
    problem = F.when(call.isNull(), F.concat(F.lit("unknown_reference "), "call_id"))
    while True:
        candidates_df = lookup_join(
            edges_df,
            paths_df.toDF("call", "path"),
            ["call"],
            "left",
            spread_by=[reader],
        ).select(
            reader.alias("place"),
            F.when(~is_cycle, _path_after(dependency_path, reader)).alias("offer"),
            problem.when(is_cycle, "dependency_cycle").alias("problem"),
        )
        updated_df = (
            candidates_df.unionByName(paths_df, allowMissingColumns=True)
            .groupBy("place")
            .agg(
                F.expr("max(coalesce(offer, path)) AS path"),
                F.expr("max(offer) > max(path) AS has_moved"),
                F.expr("collect_set(problem) AS problems"),
            )
        )
        metrics = ObservedMetrics(updated_df, moved=F.count_if("has_moved"))
        updated_df = materialize_table(metrics.rows)
        if not metrics["moved"]:
            return updated_df.drop("has_moved")
        paths_df = updated_df.select("place", "path")


def _result_path(call_path: Column, call_position: Column) -> Column:
    return _path_after(call_path, call_position.withField("phase", F.lit(RESULT)))


def _path_after(path: Column, position: Column) -> Column:
    return F.greatest(F.array(position), F.concat(path, F.array(position)))
