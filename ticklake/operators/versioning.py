"""Find the messages that register a schema version when *every* payload shape change creates one.

The logic is a sequential state machine. The registry holds the baseline fields plus some *extra* fields.
A message with exactly those fields is a no-op; any other replaces the extras with its own previously
unknown fields. The state therefore depends on every earlier message, and a long feed may never reset it.

The computation is nevertheless parallel and exact. Each slice of the feed is first reduced to a few
transition rules that map any start state to its end state. Chaining the rules yields each slice's actual
start state, from which all slices are replayed in parallel. Python processes only *runs* of consecutive
messages with the same shape: after two messages of a run, the state is either constant or alternating,
so Spark can derive it for the remaining messages.
"""

import json
from collections.abc import Collection, Sequence
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    concat,
    from_json,
    lag,
    lead,
    least,
    row_number,
    sort_array,
    to_json,
    when,
)

from ticklake.functions.names import name_array
from ticklake.operators.drift import compare_field_names
from ticklake.operators.slices import SLICE_COLUMN, RangeSlicer
from ticklake.schemas import ARRIVAL_ORDER, BASELINE_FIELDS, MESSAGE_KEY
from ticklake.sources.workspace import materialize

FieldNames = frozenset[str]
# A message's extra field names, and whether it contains every baseline field.
Shape = tuple[FieldNames, bool]
# The fields to compare (None for all), exactly which of them must be known (None for any), and the end state.
TransitionRule = tuple[FieldNames | None, FieldNames | None, FieldNames]

# Per run: the state before each of its first four messages, its change count, and the slice's prior change count.
_REPLAY_SCHEMA = f"{SLICE_COLUMN} int, run int, states array<array<string>>, changes bigint, changes_before bigint"


def find_schema_changes(
    shapes_df: DataFrame, known: Collection[str] = BASELINE_FIELDS
) -> DataFrame:
    """Return the messages that change the schema, with a 1-based ``change_no`` in arrival order.

    ``shapes_df`` comes from ``extract_payload_shapes``. Each output row includes ``new_fields`` and
    ``removed_fields``. Baseline fields always count as known, whether or not ``known`` includes them.
    """
    messages_df = compare_field_names(shapes_df, name_array(BASELINE_FIELDS)).select(
        *ARRIVAL_ORDER,
        "event_id",
        to_json(array(sort_array("new_fields"), "removed_fields")).alias("shape"),
    )
    messages_df = materialize(_with_runs(materialize(messages_df)))
    runs_df = messages_df.filter("ends_run").select(
        SLICE_COLUMN, "run", "shape", (col("step") + 1).alias("length")
    )
    initial_state = frozenset(known) - frozenset(BASELINE_FIELDS)
    start_states_df = (
        runs_df.groupBy(SLICE_COLUMN)
        .applyInArrow(_summarise_slice, f"{SLICE_COLUMN} int, rules string")
        .groupBy()
        .applyInArrow(
            lambda summaries: _compute_start_states(summaries, initial_state),
            f"{SLICE_COLUMN} int, known array<string>",
        )
    )
    replayed_df = materialize(
        runs_df.groupBy(SLICE_COLUMN)
        .cogroup(start_states_df.groupBy(SLICE_COLUMN))
        .applyInArrow(_replay_slice, _REPLAY_SCHEMA)
    )

    step = col("step")
    change_count = F.sum("changes")
    prior_change_count = (
        F.sum(change_count).over(Window.orderBy(SLICE_COLUMN)) - change_count
    )
    slice_offsets_df = replayed_df.groupBy(SLICE_COLUMN).agg(
        prior_change_count.alias("earlier")
    )
    changes_df = messages_df.join(replayed_df, [SLICE_COLUMN, "run"]).filter(
        step < col("changes")
    )
    changes_df = changes_df.withColumn(
        "shape", from_json("shape", "array<array<string>>")
    )
    state = col("states")[least(step, 2 + step % 2)]
    extra_fields = col("shape")[0]
    missing_fields = col("shape")[1]
    return changes_df.join(broadcast(slice_offsets_df), SLICE_COLUMN).select(
        (col("earlier") + col("changes_before") + step + 1).alias("change_no"),
        "kafka_timestamp",
        *MESSAGE_KEY,
        "event_id",
        array_except(extra_fields, state).alias("new_fields"),
        concat(array_except(state, extra_fields), missing_fields).alias(
            "removed_fields"
        ),
    )


def _with_runs(messages_df: DataFrame) -> DataFrame:
    """Add the slice number, ``run`` (id within the slice), ``step`` (0-based index in the run) and ``ends_run``."""
    window = Window.partitionBy(SLICE_COLUMN).orderBy(*ARRIVAL_ORDER)
    shape = col("shape")
    boundary_cols = {
        "place": row_number().over(window),
        "begins_run": ~shape.eqNullSafe(lag(shape).over(window)),
        "ends_run": ~shape.eqNullSafe(lead(shape).over(window)),
    }
    run_id = F.max(when(col("begins_run"), col("place"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_runs_df = (
        RangeSlicer(messages_df, [], ARRIVAL_ORDER)
        .distribute(messages_df)
        .withColumns(boundary_cols)
        .withColumn("run", run_id)
    )
    return with_runs_df.withColumn("step", col("place") - col("run")).drop(
        "place", "begins_run"
    )


def advance(known: FieldNames, shape: Shape) -> FieldNames:
    """Return the known extra fields after processing one message."""
    return known if shape == (known, True) else shape[0] - known


def summarise_transitions(shapes: Sequence[Shape]) -> list[TransitionRule]:
    """Build transition rules that map any start state to the state after ``shapes``; see ``apply_rules``.

    Until a message matches the known fields, each message toggles all of its extra fields between known
    and unknown. The start state then only affects ``common_fields``, those present in every message so far.
    The first match removes that dependency. There is one rule for each way to reach a first match, plus
    a final rule for no match. ``common_fields`` only shrinks, so there are at most about three rules per
    field in the first message.
    """
    common_fields = None
    state_from_empty = frozenset()
    first_matches = {}
    for index, (extra_fields, has_baseline) in enumerate(shapes):
        required = state_from_empty ^ extra_fields
        if (
            has_baseline
            and (common_fields is None or required <= common_fields)
            and (common_fields, required) not in first_matches
        ):
            first_matches[common_fields, required] = reduce(
                advance, shapes[index:], extra_fields
            )
        common_fields = (
            extra_fields if common_fields is None else common_fields & extra_fields
        )
        state_from_empty = extra_fields - state_from_empty
    return [
        *[(*condition, end_state) for condition, end_state in first_matches.items()],
        (common_fields, None, state_from_empty),
    ]


def apply_rules(known: FieldNames, rules: Sequence[TransitionRule]) -> FieldNames:
    """Apply a slice's transition rules to the start state ``known`` and return its end state."""
    *first_matches, (final_common_fields, _, state_from_empty) = rules
    for common_fields, required, end_state in first_matches:
        if required == (known if common_fields is None else known & common_fields):
            return end_state
    return state_from_empty ^ (known & final_common_fields)


def _decode_shape(shape: str) -> Shape:
    extra_fields, missing_fields = json.loads(shape)
    return frozenset(extra_fields), not missing_fields


def _sort_runs(runs: pa.Table) -> tuple[pa.Table, list[Shape], list[int]]:
    """Return a slice's sorted runs, their shapes, and reduced lengths (at most 3) that give the same end states."""
    runs = runs.sort_by("run")
    lengths = runs["length"].to_numpy()
    return (
        runs,
        list(map(cache(_decode_shape), runs["shape"].to_pylist())),
        np.minimum(lengths, 2 + lengths % 2).tolist(),
    )


def _summarise_slice(runs: pa.Table) -> pa.Table:
    _, shapes, lengths = _sort_runs(runs)
    rules = summarise_transitions(
        [shape for shape, length in zip(shapes, lengths) for _ in range(length)]
    )
    return pa.table(
        {
            SLICE_COLUMN: runs[SLICE_COLUMN][:1],
            "rules": [json.dumps(rules, default=sorted)],
        }
    )


def _compute_start_states(summaries: pa.Table, known: FieldNames) -> pa.Table:
    """Compute each slice's start state. This is the only serial step, and it processes one row per slice."""
    summaries = summaries.sort_by(SLICE_COLUMN)
    start_states = []
    for rules_json in summaries["rules"].to_pylist():
        start_states.append(sorted(known))
        rules = [
            [None if names is None else frozenset(names) for names in rule]
            for rule in json.loads(rules_json)
        ]
        known = apply_rules(known, rules)
    return pa.table(
        {
            SLICE_COLUMN: summaries[SLICE_COLUMN],
            "known": pa.array(start_states, pa.list_(pa.string())),
        }
    )


def _replay_slice(runs: pa.Table, start: pa.Table) -> pa.Table:
    """Replay a slice and return the runs that change the schema. State sequences are cached per (state, shape)."""
    runs, shapes, lengths = _sort_runs(runs)
    known = frozenset(start["known"][0].as_py())
    sequence_ids = {}
    sequences = []
    run_sequence_ids = []
    for shape, length in zip(shapes, lengths):
        sequence_id = sequence_ids.setdefault((known, shape), len(sequences))
        if sequence_id == len(sequences):
            sequences.append(list(accumulate([shape] * 3, advance, initial=known)))
        run_sequence_ids.append(sequence_id)
        known = sequences[sequence_id][length]

    # Within a run, every message changes the schema until one matches the state; the rest are no-ops.
    first_match_steps = [
        (
            sequence.index(extra_fields)
            if has_baseline and extra_fields in sequence
            else np.iinfo(np.int64).max
        )
        for (_, (extra_fields, has_baseline)), sequence in zip(sequence_ids, sequences)
    ]
    change_counts = np.minimum(
        np.array(first_match_steps)[run_sequence_ids], runs["length"].to_numpy()
    )
    states = pa.array(
        [list(map(sorted, sequence)) for sequence in sequences],
        pa.list_(pa.list_(pa.string())),
    ).take(run_sequence_ids)
    columns = {
        "states": states,
        "changes": change_counts,
        "changes_before": np.cumsum(change_counts) - change_counts,
    }
    return pa.table(
        {SLICE_COLUMN: runs[SLICE_COLUMN], "run": runs["run"], **columns}
    ).filter(change_counts > 0)
