"""The flow of every packet, with busy connections spread over many tasks.

A flow's start depends on the one before it, so a connection's packets must be judged in
order. Instead of walking a whole connection in one task, its packets are cut by the hour:

1. Per connection and hour, a narrow pass over the packet times finds which flow the hour
   ends in. That depends on the flow the hour begins in, so the pass lists one outcome for
   every time at which the first new flow could start.
2. These few rows are folded in order of time. The fold carries one flow start and tells
   each hour the flow that it begins in.
3. All hours are then judged independently.

Each pass streams over sorted Arrow batches. Only the first one holds more than a batch: the
times (9 bytes a packet) of one connection in one hour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HOUR_US = 3_600_000_000
#: A maximum duration, in seconds, that no flow reaches.
NO_LIMIT = 1e12
_ALWAYS = 2**63 - 1
_NONE = -2**62

Batches = Iterator[pa.RecordBatch]


def _differs(rows: pa.RecordBatch, columns: list[str], last: pa.RecordBatch | None) -> np.ndarray:
    """Mark rows that differ from the row before; ``last`` is the row before the first."""
    new = np.zeros(len(rows), bool)
    new[0] = last is None
    for name in columns:
        column = rows.column(name)
        if last is not None:
            column = pa.concat_arrays([last.column(name), column])
        here, before = column[1:], column[:-1]
        other = pc.or_(pc.fill_null(pc.not_equal(here, before), False), pc.xor(pc.is_null(here), pc.is_null(before)))
        new[len(new) - len(other):] |= other.to_numpy(zero_copy_only=False)
    return new


def _numbers(column: pa.Array, missing: int) -> np.ndarray:
    return pc.fill_null(column, missing).to_numpy(zero_copy_only=False)


def _optional(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.int64(), mask=values == _NONE)


def hour_outcomes(key: list[str], idle: int, longest: int) -> Callable[[Batches], Batches]:
    """Rows (key, hour, first, last, until, flow_start, first_swapped) for sorted packets.

    If the hour's first new flow starts at or before ``until`` (and after the ``until`` of
    the row before), the hour ends in the flow that starts at ``flow_start``.
    """

    def outcomes(ts: np.ndarray, swapped: np.ndarray, begins: np.ndarray, heads: pa.Table) -> pa.RecordBatch:
        ends = np.append(begins[1:], len(ts))
        first, last = ts[begins], ts[ends - 1]
        gap = np.append(True, np.diff(ts) >= idle)
        gap[begins] = True
        session = np.maximum.accumulate(np.where(gap, np.arange(len(ts)), 0))[ends - 1]
        hour = heads.column("hour").to_numpy() * HOUR_US
        # Only without an idle gap can the flow before the hour decide how it ends.
        open_ended = (session == begins) & (first - hour < idle)
        plain = ~open_ended & (last - ts[session] < longest)
        group, until, start = [np.flatnonzero(plain)], [np.full(plain.sum(), _ALWAYS)], [session[plain]]
        for i in np.flatnonzero(~plain).tolist():
            own = ts[session[i]:ends[i]]
            begin = np.zeros(1, np.int64)
            if open_ended[i] and longest < NO_LIMIT * 1_000_000:
                begin = np.unique(own[:np.searchsorted(own, own[0] + longest) + 1], return_index=True)[1]
            at = begin.copy()
            while len(onward := np.flatnonzero((following := np.searchsorted(own, own[at] + longest)) < len(own))):
                at[onward] = following[onward]
            kept = np.append(at[1:] != at[:-1], True)
            group.append(np.full(kept.sum(), i))
            until.append(own[begin[kept]] if open_ended[i] else np.full(1, _ALWAYS))
            start.append(session[i] + at[kept])
        rows, at = np.concatenate(group), np.concatenate(start)
        named = {c: heads.column(c).take(pa.array(rows)).combine_chunks() for c in [*key, "hour"]}
        return pa.record_batch(named | {"first": first[rows], "last": last[rows], "until": np.concatenate(until),
                                        "flow_start": ts[at], "first_swapped": swapped[at]})

    def run(batches: Batches) -> Batches:
        times, heads, begins, size, last = [], [], [], 0, None

        def finished() -> pa.RecordBatch:
            ts, swapped = (np.concatenate(part) for part in zip(*times, strict=True))
            return outcomes(ts, swapped, np.concatenate(begins), pa.Table.from_batches(heads))

        for batch in batches:
            if not len(batch):
                continue
            starts = np.flatnonzero(_differs(batch, [*key, "hour"], last))
            last = batch.slice(len(batch) - 1)
            ts, swapped = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("ts_us", "swapped"))
            if len(starts):
                cut = int(starts[-1])
                if size + cut:
                    times.append((ts[:cut], swapped[:cut]))
                    heads.append(batch.take(pa.array(starts[:-1])))
                    begins.append(size + starts[:-1])
                    yield finished()
                times, heads, begins, size = [], [batch.slice(cut, 1)], [np.zeros(1, np.int64)], 0
                ts, swapped = ts[cut:], swapped[cut:]
            times.append((ts, swapped))
            size += len(ts)
        if size:
            yield finished()

    return run


def hour_entries(key: list[str], idle: int, longest: int) -> Callable[[Batches], Batches]:
    """One row per key and hour: the flow it begins in, and the packet times around it."""

    def run(batches: Batches) -> Batches:
        waiting, last = None, None
        start = swapped = before = wanted = None
        for batch in batches:
            if not len(batch):
                continue
            new_key = _differs(batch, key, last)
            new_hour = new_key | _differs(batch, ["hour"], last)
            last = batch.slice(len(batch) - 1)
            entries = []
            columns = [batch.column(c).to_pylist() for c in ("first", "last", "until", "flow_start", "first_swapped")]
            for other, begins, first, end, until, leaves, leaves_swapped in zip(new_key.tolist(), new_hour.tolist(), *columns, strict=True):
                if begins:
                    if other:
                        start = swapped = before = None
                    entries.append((start, swapped, before))
                    wanted = first if before is None or first - before >= idle else start + longest
                    before = end
                if wanted is not None and wanted <= until:
                    start, swapped, wanted = leaves, leaves_swapped, None
            hours = np.flatnonzero(new_hour)
            if not len(hours):
                continue
            first = np.where(new_key, _NONE, batch.column("first").to_numpy())[hours]
            if waiting:
                yield pa.record_batch(waiting | {"_next_ts": _optional(np.append(waiting["_next_ts"], first[0]))})
            starts, swaps, prior = zip(*entries, strict=True)
            heads = batch.take(pa.array(hours))
            waiting = {c: heads.column(c) for c in [*key, "hour"]} | {
                "_prev_ts": pa.array(prior, pa.int64()), "_next_ts": first[1:],
                "flow_start": pa.array(starts, pa.int64()), "first_swapped": pa.array(swaps, pa.bool_())}
        if waiting:
            yield pa.record_batch(waiting | {"_next_ts": _optional(np.append(waiting["_next_ts"], _NONE))})

    return run


def packet_flows(columns: list[str], idle: int, longest: int, drop_repeats: bool) -> Callable[[Batches], Batches]:
    """Packets with their flow. Each hour's entry row, which has no time, comes before them."""

    def run(batches: Batches) -> Batches:
        waiting, last_seq = None, _NONE
        entry = {"flow_start": _NONE, "first_swapped": False, "_prev_ts": _NONE, "_next_ts": _NONE}
        for batch in batches:
            if not len(batch):
                continue
            marker = batch.column("ts_us").is_null().to_numpy(zero_copy_only=False)
            seq = _numbers(batch.column("seq"), _NONE)
            repeat = seq == np.append(last_seq, seq[:-1])
            last_seq = seq[-1]
            rows = np.flatnonzero(~marker & ~(repeat & drop_repeats))
            hour = np.cumsum(marker)[rows]
            entries = {c: np.append(entry[c], _numbers(batch.column(c), False if c == "first_swapped" else _NONE)[marker]) for c in entry}
            entry = {c: values[-1] for c, values in entries.items()}
            ts, swapped = _numbers(batch.column("ts_us"), 0)[rows], _numbers(batch.column("swapped"), False)[rows]
            if waiting and (len(rows) or marker.any()):
                if len(rows) and hour[0] == 0:
                    waiting[1][-1] = ts[0]
                yield pa.record_batch(waiting[0] | {"_next_ts": _optional(waiting[1])})
                waiting = None
            if not len(rows):
                continue

            place = np.arange(len(ts))
            begins = np.append(True, hour[1:] != hour[:-1])
            before = np.where(begins, entries["_prev_ts"][hour], np.append(0, ts[:-1]))
            first = ts - before >= idle
            seed = np.maximum.accumulate(np.where(begins | first, place, 0))
            start = np.where(first, ts, entries["flow_start"][hour])[seed]
            first_swapped = np.where(first, swapped, entries["first_swapped"][hour])[seed]
            for a in np.unique(seed[ts - start >= longest]).tolist():
                own = ts[a:np.searchsorted(seed, a, "right")]
                at = np.searchsorted(own, start[a] + longest)
                while at < len(own):
                    end = np.searchsorted(own, own[at] + longest)
                    start[a + at:a + end], first_swapped[a + at:a + end], first[a + at] = own[at], swapped[a + at], True
                    at = end

            if hour[-1] == len(entries["flow_start"]) - 1:
                entry |= {"flow_start": start[-1], "first_swapped": first_swapped[-1], "_prev_ts": ts[-1]}
            after = np.where(np.append(begins[1:], True), entries["_next_ts"][hour], np.append(ts[1:], 0))
            taken = batch.select(columns).take(pa.array(rows))
            waiting = ({c: taken.column(c) for c in columns} | {
                "_prev_ts": _optional(before), "_next_ts": None, "flow_start": pa.array(start),
                "first_swapped": pa.array(first_swapped), "_flow_first": pa.array(first)}, after)
        if waiting:
            yield pa.record_batch(waiting[0] | {"_next_ts": _optional(waiting[1])})

    return run
