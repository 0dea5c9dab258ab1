"""Per-arrival clustering for keys that fit in a single task, backed by the state store."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from topictide.kernels.online import KEY_STATE_SCHEMA, KeyState, advance
from topictide.operators.validity import OK
from topictide.settings import FitRule, Limits
from topictide.streaming.large_keys import BatchChanges

_ANNOTATION_SCHEMA = (
    "step bigint, moved array<struct<uuid:string,label:bigint>>, "
    "caused array<struct<label:bigint,born_step:bigint,born_label:bigint,born_seq:bigint,"
    "first_uuid:string,n_documents:bigint,updates:bigint>>"
)


def annotate_arrivals(
    arrivals: DataFrame, keys: Sequence[str], rule: FitRule
) -> DataFrame:
    """Annotate valid arrivals with `step`, label changes (`moved`) and cluster updates (`caused`).

    Processed rows have a null `vector`. In streaming mode, a key that exceeds `Limits.tile_rows`
    arrivals permanently migrates out of the state store. Its stored arrivals are re-emitted, and
    new ones pass through one Arrow batch at a time. Both keep their `vector` for processing by
    `LargeKeyStore`. In batch mode, every key must fit in a single task.
    """
    schema = StructType(
        [*arrivals.schema, *StructType.fromDDL(_ANNOTATION_SCHEMA)]
    ).toNullable()
    max_rows = Limits.of(arrivals.sparkSession).tile_rows
    columns = schema.names

    def process_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _process_arrivals_in_order(KeyState(), [pdf], rule)[1]

    def process_group_with_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator:
        *fields, is_large = (
            group_state.get if group_state.exists else (*KeyState(), False)
        )
        state, buffered = KeyState(*fields), []
        while not is_large and (next_pdf := next(pdfs, None)) is not None:
            buffered.append(next_pdf)
            is_large = len(state.seqs) + sum(map(len, buffered)) > max_rows
        if is_large:
            stored = (
                [_get_stored_arrivals(state).assign(**dict(zip(keys, key)))]
                if state.seqs
                else []
            )
            for pdf in chain(stored, buffered, pdfs):
                yield pdf.assign(**{name: None for name in columns if name not in pdf})
            state = KeyState()
        else:
            state, annotated = _process_arrivals_in_order(state, buffered, rule)
            yield annotated
        group_state.update((*state, is_large))

    if not arrivals.isStreaming:
        return arrivals.groupBy(*keys).applyInPandas(process_group, schema)
    state_schema = f"{KEY_STATE_SCHEMA}, outgrown boolean"
    return arrivals.groupBy(*keys).applyInPandasWithState(
        process_group_with_state,
        schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def extract_changes(annotated: DataFrame, keys: Sequence[str]) -> BatchChanges:
    """Extract updates, moves and documents from the arrivals processed by `annotate_arrivals`."""
    processed = annotated.where((col("status") == OK) & col("vector").isNull())
    return BatchChanges(
        processed.select(*keys, "step", "seq", inline("caused")),
        processed.select(*keys, "step", inline("moved")),
        processed.select(*keys, "step", "seq", "uuid", "text"),
    )


def _process_arrivals_in_order(
    state: KeyState, pdfs: list[pd.DataFrame], rule: FitRule
) -> tuple[KeyState, pd.DataFrame]:
    # There are many small groups, and NumPy has far less per-call overhead than pandas.
    columns = {
        name: np.concatenate([pdf[name].values for pdf in pdfs]) for name in pdfs[0]
    }
    is_valid = columns["status"] == OK
    order = np.lexsort((columns["seq"], ~is_valid))
    n_valid = np.count_nonzero(is_valid)
    columns = {name: column[order] for name, column in columns.items()}
    steps = [
        len(state.seqs) + 1 + i if i < n_valid else None for i in range(len(order))
    ]

    moves_by_step = defaultdict(list)
    updates_by_step = defaultdict(list)
    if n_valid:
        seqs, uuids, vectors = (
            columns[name][:n_valid].tolist() for name in ("seq", "uuid", "vector")
        )
        state, moves, updates = advance(state, seqs, uuids, np.array(vectors), rule)
        for step, document, label in moves:
            moves_by_step[step].append((state.uuids[document - 1], label))
        for step, label, born_step, born_label, first_document, *counts in updates:
            resolved_ids = state.seqs[born_step - 1], state.uuids[first_document - 1]
            updates_by_step[step].append(
                (label, born_step, born_label, *resolved_ids, *counts)
            )
    columns.update(vector=None, step=np.array(steps, object))
    columns.update(
        moved=list(map(moves_by_step.get, steps)),
        caused=list(map(updates_by_step.get, steps)),
    )
    return state, pd.DataFrame(columns)


def _get_stored_arrivals(state: KeyState) -> pd.DataFrame:
    vectors = np.frombuffer(state.vectors).reshape(len(state.seqs), -1)
    pdf = pd.DataFrame(
        {"seq": state.seqs, "uuid": state.uuids, "vector": list(vectors)}
    )
    return pdf.assign(step=pdf.index + 1, status=OK)
