"""Validity intervals that late versions correct, with every state once published."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Rows that a task hands back at a time.
ROWS_A_BATCH = 10_000


class PublishedHistory:
    """The versions of one key as published so far; late rows split, join or replace them.

    Equal neighbouring rows form one version. Adding rows looks only at the
    versions around them, however long the history is.
    """

    def __init__(self, values_of: Callable[[tuple], tuple]):
        self.values_of = values_of
        self.moments: list = []
        self.rows: dict = {}
        self.starts: list = []
        self.published: dict = {}

    def add(self, known_at, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Put in ``(moment, row)`` pairs; yield ``(values, start, end, known_from, known_to)`` of each state replaced."""
        changed = set()
        for moment, row in rows:
            if moment not in self.rows:
                insort(self.moments, moment)
            elif row <= self.rows[moment]:
                continue
            self.rows[moment] = row
            changed.add(moment)
        # Whether a row starts a version depends on the row before it.
        for moment in list(changed):
            after = bisect_left(self.moments, moment) + 1
            changed.update(self.moments[after : after + 1])
        for moment in changed:
            self._mark_start(moment)
        # A version ends where the next one starts.
        for moment in list(changed):
            before = bisect_left(self.starts, moment) - 1
            if before >= 0:
                changed.add(self.starts[before])
        for start in changed:
            current, state = self._version(start), self.published.get(start)
            if state and state[0] == current:
                continue
            if state:
                yield *state[0], state[1], known_at
                del self.published[start]
            if current:
                self.published[start] = current, known_at

    def current(self) -> Iterator[tuple]:
        """The states that still hold, in the form that ``add`` yields."""
        for version, known_from in self.published.values():
            yield *version, known_from, None

    def _mark_start(self, moment) -> None:
        at = bisect_left(self.moments, moment)
        values = self.values_of(self.rows[moment])
        starts = at == 0 or self.values_of(self.rows[self.moments[at - 1]]) != values
        place = bisect_left(self.starts, moment)
        marked = self.starts[place : place + 1] == [moment]
        if starts and not marked:
            self.starts.insert(place, moment)
        elif marked and not starts:
            del self.starts[place]

    def _version(self, start) -> tuple | None:
        place = bisect_left(self.starts, start)
        if self.starts[place : place + 1] != [start]:
            return None
        following = self.starts[place + 1 : place + 2]
        return self.values_of(self.rows[start]), start, following[0] if following else None


def history_as_known(rows: DataFrame, key: str, moment: str, known_at: str, order: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Every version of every ``key``, for each period in which the published history held it.

    A row says that ``compare`` holds from ``moment`` on, and was learned at
    ``known_at``. At any time the history of a key consists of the rows known
    by then: of rows with one ``moment`` the greatest by ``order``, then
    ``compare`` counts (null lowest), and consecutive rows equal in
    ``compare`` (null equal to null) form one version.

    Output: ``key``, ``compare``, ``valid_from``, ``valid_to`` (null for the
    last version), ``known_from``, ``known_to`` (null for states that still
    hold). Rows with a null ``key``, ``moment`` or ``known_at`` have no place
    in a history and are left out. Repeated rows, and the order in which rows
    are stored, change nothing.

    Rows stream through the task of their key in the order they became known.
    The task remembers one row for each moment of the key at hand, so a single
    key may have millions of distinct moments, not billions.
    """
    columns = [key, known_at, moment, *order, *compare]
    fields = {f.name: f.dataType for f in rows.select(*columns).schema}
    kept = rows.select(*columns).dropna(subset=[key, moment, known_at])
    # A row that several files repeat adds nothing after the first of them.
    first = kept.groupBy(*[c for c in columns if c != known_at]).agg(F.min(known_at).alias(known_at)).select(*columns)
    schema = StructType(
        [StructField(key, fields[key])]
        + [StructField(c, fields[c]) for c in compare]
        + [StructField(c, fields[moment]) for c in ("valid_from", "valid_to")]
        + [StructField(c, fields[known_at]) for c in ("known_from", "known_to")]
    )
    arrow_schema, n_order = to_arrow_schema(schema), len(order)

    def values_of(row: tuple) -> tuple:
        return row[n_order:]

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Pairs sort nulls first without comparing them with values.
        received = (
            (k, known, at, tuple((v is not None, v) for v in rest))
            for batch in batches
            for k, known, at, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        )
        for k, of_key in groupby(received, itemgetter(0)):
            history = PublishedHistory(values_of)
            for known, arrived in groupby(of_key, itemgetter(1)):
                for state in history.add(known, (r[2:] for r in arrived)):
                    yield k, *(v for _, v in state[0]), *state[1:]
            for state in history.current():
                yield k, *(v for _, v in state[0]), *state[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = states(batches)
        while part := list(islice(found, ROWS_A_BATCH)):
            arrays = [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), arrow_schema, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return first.repartition(key).sortWithinPartitions(key, known_at, moment).mapInArrow(run, schema)
