"""Run a state machine over each key's ordered rows, spreading skewed keys across tasks.

A key that fits in one task is scanned in a single pass. A skewed key is range-partitioned, and its
partitions are scanned in parallel from speculative entry states. Chaining their exit states shows
which entry states were mispredicted, and only those partitions are rescanned. The result always
matches a sequential scan; machines with short memory or few states need one to three passes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.arrays import apply_sorted, sort_table
from tickloom.operators.groups import find_skewed_groups
from tickloom.operators.ordering import split_skewed_groups
from tickloom.sources.scratch import materialize

State = tuple[float, ...]


@dataclass(frozen=True)
class StateMachine:
    """A state machine whose ``step(rows, state)`` maps sorted rows to output and the next state.

    The first of ``likely_states`` is the initial state; the rest are extra candidate entry states.
    """

    step: Callable[[pa.Table, State], tuple[pa.Table, State]]
    likely_states: tuple[State, ...]
    schema: str


def scan_in_order(
    rows: DataFrame,
    machine: StateMachine,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``machine`` over the ordered rows of each key and return its output.

    ``sized_like`` is an optional superset of ``rows`` that is cheaper to count for skew detection.
    """
    step = machine.step
    initial = machine.likely_states[0]

    def scan_unskewed(unskewed_df: DataFrame) -> DataFrame:
        return apply_sorted(
            unskewed_df, keys, order, lambda t: step(t, initial)[0], machine.schema
        )

    def scan_partition(table: pa.Table, entry_table: pa.Table) -> pa.Table:
        state = tuple(entry_table["entry"][0].as_py())
        return step(sort_table(table.drop_columns("part"), order), state)[0]

    skewed_groups = find_skewed_groups(rows if sized_like is None else sized_like, keys)
    if skewed_groups is None:
        return scan_unskewed(rows)

    if sized_like is not None:
        rows = materialize(rows)
    unskewed_result = scan_unskewed(rows.join(skewed_groups, list(keys), "anti"))
    partitioned_df = split_skewed_groups(rows, keys, order, skewed_groups)
    entry_states = _resolve_entry_states(partitioned_df, machine, keys, order)
    cogrouped = partitioned_df.groupBy(*keys, "part").cogroup(
        entry_states.groupBy(*keys, "part")
    )
    return unskewed_result.unionByName(
        cogrouped.applyInArrow(scan_partition, machine.schema)
    )


def _resolve_entry_states(
    partitioned_df: DataFrame,
    machine: StateMachine,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return each partition's entry state in a sequential scan. Each pass resolves at least one."""
    group_keys = [*keys, "part"]
    step = machine.step
    initial = machine.likely_states[0]

    def compute_exit_states(table: pa.Table, candidates: pa.Table) -> pa.Table:
        table = sort_table(table, order)
        exit_states = [
            step(table, tuple(entry))[1] for entry in candidates["entry"].to_pylist()
        ]
        return candidates.append_column(
            "exit", pa.array(exit_states, pa.list_(pa.float64()))
        )

    likely_states = F.lit([list(state) for state in machine.likely_states])
    candidates = materialize(
        partitioned_df.select(*group_keys)
        .distinct()
        .withColumn("entry", F.explode(likely_states))
    )
    transition_schema = candidates.withColumn("exit", F.col("entry")).schema
    entry_schema = candidates.withColumn("tried", F.lit(True)).schema
    transitions = None
    while True:
        unresolved_df = partitioned_df.join(candidates, group_keys, "semi")
        cogrouped = unresolved_df.groupBy(*group_keys).cogroup(
            candidates.groupBy(*group_keys)
        )
        new_transitions = cogrouped.applyInArrow(compute_exit_states, transition_schema)
        transitions = materialize(
            new_transitions
            if transitions is None
            else transitions.unionByName(new_transitions)
        )
        entry_states = materialize(
            apply_sorted(
                transitions,
                keys,
                ["part"],
                lambda t: _propagate_states(t, initial),
                entry_schema,
            )
        )
        candidates = entry_states.filter("NOT tried").drop("tried")
        if candidates.isEmpty():
            return entry_states


def _propagate_states(transitions: pa.Table, initial: State) -> pa.Table:
    """Propagate one key's state across partitions, speculating past unevaluated entry states.

    States are compared as strings so that NaN equals itself.
    """
    exits_by_partition: dict[int, dict[str, list[float]]] = {}
    row_index_by_partition = {}
    for row_index, transition in enumerate(
        transitions.select(["part", "entry", "exit"]).to_pylist()
    ):
        exits_by_partition.setdefault(transition["part"], {})[
            repr(transition["entry"])
        ] = transition["exit"]
        row_index_by_partition[transition["part"]] = row_index

    state = [float(value) for value in initial]
    entry_states = []
    evaluated = []
    state_unchanged = False
    for exit_by_entry in exits_by_partition.values():
        entry_states.append(state)
        evaluated.append(repr(state) in exit_by_entry)
        if evaluated[-1]:
            state_unchanged = exit_by_entry[repr(state)] == state
            state = exit_by_entry[repr(state)]
        elif not state_unchanged:
            state = next(iter(exit_by_entry.values()))
    result = transitions.take(list(row_index_by_partition.values())).drop_columns(
        ["entry", "exit"]
    )
    result = result.append_column(
        "entry", pa.array(entry_states, pa.list_(pa.float64()))
    )
    return result.append_column("tried", pa.array(evaluated))
