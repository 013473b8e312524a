"""Repair malformed conversations with the minimum-cost edits that make their roles alternate.

The edits are a shortest path through a lattice, found with the auction algorithm
(:mod:`cellartext.llm.edit_lattice`). Each auction handles at most ``SEGMENT_ROWS`` rows. Longer
conversations are split into segments, each with a state-to-state cost matrix. A suffix scan then
gives each segment the cost of the remaining segments, and a prefix scan gives its entry state. The
result is identical to running a single auction over the whole conversation.
"""

from collections.abc import Callable
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellartext.llm import edit_lattice
from cellartext.llm.columns import (
    WHITE_SPACE,
    bind_once,
    nested_literal,
    digest,
    null_to_empty,
    record,
)
from cellartext.llm.edit_lattice import EMPTY, STATES, EditCosts
from cellartext.operators.joins import lookup_join
from cellartext.operators.numbering import number_within_groups
from cellartext.operators.scans import compute_exclusive_scan
from cellartext.operators.storing import checkpoint, materialize

SEGMENT_ROWS = 128
_STEPS_TYPE = "array<struct<edit: string, row: int, role: string, cost: bigint>>"
_MATRIX_TYPE = "array<array<bigint>>"
_INFINITE_COST = 2**60


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Compute the ``edits`` per ``conv_id`` and ``segment`` from ``(conv_id, turn, role, text)``.

    ``is_whole`` is true if the conversation has a single segment. ``edit`` is a one-letter code:
    K (keep), R (reassign the role), D (delete) or I (insert an empty turn). Each edit also has its
    ``cost``, the row's ``turn``, the new ``role`` and ``text``, and these diagnostics:

    - ``fault``: the first that applies of "blank", "duplicate" (an earlier row has the same role
      and text) and "truncated" (it doesn't end in . ! or ?). The first two are always deleted.
    - ``missing_before``: the number of turn numbers skipped before the row.
    - ``out_of_order``: whether the row's role cannot follow the previous row's. Roles are compared
      by their first letter.

    Rows are ordered by turn (nulls first), then role, then text. Repeated rows count as duplicates.
    Cost ties go to the lexicographically smallest sequence of edit codes. A null text or role is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are processed in
    full, other columns are ignored regardless of name, and empty input produces empty output.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            "No cost may be negative, and an insertion must cost something."
        )
    message_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    rows = turns.select(F.struct("conv_id").alias("key"), "turn", *message_cols)
    long_counts = rows.groupBy("key").count().where(F.col("count") > SEGMENT_ROWS)
    long_keys = materialize(long_counts, most=F.max("count")).select("key")
    repaired = _compute_edits(
        _group_short_conversations(lookup_join(rows, long_keys, "key", "anti")), costs
    )
    if long_keys.rows:
        segments = checkpoint(
            _segment_long_conversations(lookup_join(rows, long_keys, "key", "semi"))
        )
        boundaries = _compute_boundary_states(
            segments, long_keys.metrics["most"] // SEGMENT_ROWS + 1, costs
        )
        repaired = repaired.unionByName(
            _compute_edits(segments.join(boundaries, ["key", "segment"]), costs)
        )
    return repaired


def extract_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return repaired ``(conv_id, turn, role, text)`` rows. Turns ascend, with gaps between segments."""
    retained_edits = F.filter("edits", lambda edit: edit["edit"] != "D")
    rows = repairs.select(
        "conv_id", "segment", F.posexplode(retained_edits).alias("place", "edit")
    )
    turn = F.col("segment") * (2 * SEGMENT_ROWS) + F.col("place")
    return rows.select("conv_id", turn.alias("turn"), "edit.role", "edit.text")


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Group each short conversation into a single segment."""
    sorted_rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))

    def flag_duplicates(messages: Column) -> Column:
        return F.transform(
            messages, lambda message, i: F.array_position(messages, message) <= i
        )

    messages = F.transform("rows", lambda row: row.dropFields("turn"))
    grouped = rows.repartition("key").groupBy("key").agg(sorted_rows.alias("rows"))
    segments = grouped.withColumns(
        {
            "seen": bind_once(messages, flag_duplicates),
            "previous": F.get("rows", -1),
            "segment": F.lit(0).cast("long"),
            "n_later": F.lit(0).cast("long"),
            "entry": F.lit(EMPTY),
            "exit_costs": F.lit(None).cast("array<bigint>"),
        }
    )
    return _diagnose_segments(segments)


def _segment_long_conversations(rows: DataFrame) -> DataFrame:
    """Split long conversations into segments, each with its preceding row as ``previous``."""
    numbered = number_within_groups(rows, "key", ["turn", "role", "text"], "place")
    numbered = numbered.withColumn(
        "said", F.struct("key", "role", digest(F.col("text")))
    )
    occurrences = numbered.groupBy("said").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    joined = lookup_join(
        numbered, materialize(occurrences.where("n > 1").drop("n")), "said"
    )

    def segment_index(position_expr: str) -> Column:
        return F.expr(f"({position_expr} - 1) div {SEGMENT_ROWS}")

    own_segment = segment_index("place")
    next_row_segment = segment_index("least(place + 1, group_size)")
    exploded = joined.withColumn(
        "segment", F.explode(F.sequence(own_segment, next_row_segment))
    )
    row = F.struct("turn", "role", "text")
    in_own_segment = F.col("segment") == own_segment
    item = record(place=F.col("place"), row=row, seen=F.col("place") > F.col("first"))
    grouped = exploded.groupBy("key", "segment").agg(
        F.sort_array(F.collect_list(F.when(in_own_segment, item))).alias("items"),
        F.max(F.when(~in_own_segment, row)).alias("previous"),
        F.max(segment_index("group_size") - F.col("segment")).alias("n_later"),
    )
    unpacked = grouped.withColumns(
        {"rows": F.col("items.row"), "seen": F.col("items.seen")}
    )
    return _diagnose_segments(unpacked.drop("items"))


def _diagnose_segments(segments: DataFrame) -> DataFrame:
    """Add diagnostic fields to each element of ``rows``, and encode the rows as ``shape``."""

    def diagnose_row(row: Column, index: Column) -> Column:
        previous_row = F.coalesce(F.get("rows", index - 1), "previous")
        last_char = F.right(F.rtrim(row["text"], F.lit(WHITE_SPACE)), F.lit(1))
        fault = (
            F.when(last_char == "", "blank")
            .when(F.col("seen")[index], "duplicate")
            .when(~last_char.isin(".", "!", "?"), "truncated")
        )
        role_pair = F.concat(_role_initial(previous_row), _role_initial(row))
        return (
            row.withField("fault", fault)
            .withField(
                "missing_before",
                F.greatest(row["turn"] - previous_row["turn"] - 1, F.lit(0)),
            )
            .withField(
                "out_of_order", role_pair.isin("su", "ua", "au").eqNullSafe(False)
            )
        )

    def encode_row(row: Column) -> Column:
        role_code = F.when(
            _role_initial(row).isin("s", "u", "a"), _role_initial(row)
        ).otherwise("o")
        code_if_valid = F.when(row["fault"].isNull(), role_code)
        return code_if_valid.when(
            row["fault"] == "truncated", F.upper(role_code)
        ).otherwise("x")

    diagnosed = segments.withColumn("rows", F.transform("rows", diagnose_row)).drop(
        "seen", "previous"
    )
    return diagnosed.withColumn(
        "shape", F.array_join(F.transform("rows", encode_row), "")
    )


def _compute_boundary_states(
    segments: DataFrame, n_segments: int, costs: EditCosts
) -> DataFrame:
    """Compute each segment's ``entry`` state and ``exit_costs`` (the remaining cost per state)."""

    def with_exclusive_scan(
        rows: DataFrame, order_col: str, value: Column, *monoid
    ) -> DataFrame:
        values = rows.select(
            "key", F.col(order_col).alias("place"), value.alias("value")
        )
        prefixes = compute_exclusive_scan(
            values, n_segments, *monoid
        ).withColumnRenamed("place", order_col)
        return rows.join(prefixes, ["key", order_col])

    def min_plus_dot(left: Column, right: Column) -> Column:
        return F.array_min(F.zip_with(left, right, lambda x, y: x + y))

    def prepend_segment_costs(suffix_matrix: Column, segment_matrix: Column) -> Column:
        transposed = F.transform(
            F.lit(list(STATES)), lambda j: F.transform(suffix_matrix, lambda r: r[j])
        )
        return F.transform(
            segment_matrix,
            lambda r: F.transform(transposed, lambda c: min_plus_dot(r, c)),
        )

    def compute_exit_states(shape: str, exit_costs: tuple[int, ...]) -> list[int]:
        return [
            edit_lattice.find_min_cost_steps(shape, s, exit_costs, costs)[1]
            for s in STATES
        ]

    def compose_transitions(earlier: Column, later: Column) -> Column:
        return F.transform(earlier, lambda state: later[state])

    cost_matrix = _make_memoized_udf(
        partial(edit_lattice.crossing_costs, costs=costs), _MATRIX_TYPE
    )("shape")
    identity = nested_literal(
        [[_INFINITE_COST * (a != b) for b in STATES] for a in STATES], _MATRIX_TYPE
    )
    with_costs = with_exclusive_scan(
        segments.drop("rows"), "n_later", cost_matrix, prepend_segment_costs, identity
    )
    remaining_costs = F.transform(
        "before", lambda row: min_plus_dot(row, F.lit(costs.of_ending()))
    )
    with_costs = checkpoint(
        with_costs.withColumn("exit_costs", remaining_costs).drop("before")
    )

    exit_states = _make_memoized_udf(compute_exit_states, "array<int>")(
        "shape", "exit_costs"
    )
    with_states = with_exclusive_scan(
        with_costs, "segment", exit_states, compose_transitions, F.lit(list(STATES))
    )
    return with_states.select(
        "key", "segment", "exit_costs", F.col("before")[EMPTY].alias("entry")
    )


def _compute_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def solve_segment(
        shape: str, entry_state: int, exit_costs: tuple | None, is_last: bool
    ) -> list[tuple]:
        steps, exit_state = edit_lattice.find_min_cost_steps(
            shape, entry_state, costs.of_ending() if is_last else exit_costs, costs
        )
        return (
            steps + edit_lattice.get_final_insertions(exit_state, costs)
            if is_last
            else steps
        )

    def apply_step(step: Column) -> Column:
        row = F.get("rows", step["row"])
        return record(
            edit=step["edit"],
            cost=step["cost"],
            turn=row["turn"],
            role=F.coalesce(step["role"], row["role"]),
            text=null_to_empty(row["text"]),
            **{name: row[name] for name in ("fault", "missing_before", "out_of_order")},
        )

    is_last = F.col("n_later") == 0
    steps = _make_memoized_udf(solve_segment, _STEPS_TYPE)(
        "shape", "entry", "exit_costs", is_last
    )
    return segments.withColumn("steps", steps).select(
        "key.conv_id",
        "segment",
        (is_last & (F.col("segment") == 0)).alias("is_whole"),
        F.transform("steps", apply_step).alias("edits"),
    )


def _make_memoized_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF, memoized per batch since most conversations share a few shapes."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def memoized_udf(*columns: pa.Array) -> pa.Array:
        cached_func = cache(func)
        arg_tuples = zip(*(map(_to_hashable, column.to_pylist()) for column in columns))
        return pa.array([cached_func(*args) for args in arg_tuples], arrow_type)

    return memoized_udf


def _to_hashable(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value


def _role_initial(row: Column) -> Column:
    return F.substring(row["role"], 1, 1)
