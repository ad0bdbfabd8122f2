"""Stateful processors for streams whose state is not a window: coalescing cycles and first deliveries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Offsets that are equal but for so many low bits share one state row.
BLOCK_BITS = 12

CYCLE_OUTPUT = (
    "fingerprint STRING, cycle_no LONG, members LONG, first_arrival_ms LONG, release_ms LONG, "
    "partition INT, offset LONG, value STRING"
)
CYCLE_FIELDS = [field.split()[0] for field in CYCLE_OUTPUT.split(", ")]
RELEASE = CYCLE_FIELDS.index("release_ms")


class CycleProcessor(StatefulProcessor):
    """The open delay cycles of one shard of fingerprints, closed by a later arrival or by an event-time timer.

    Input rows carry fingerprint, arrival_ms, release_ms, partition, offset and
    the marked value. State holds one entry for each fingerprint with an open
    cycle, and none after the cycle's release. A shard is read and written once
    for each micro-batch, however many fingerprints it has.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", CYCLE_OUTPUT)

    def _settle(self, cycles, clock: int):
        """Emit the cycles that are released at ``clock`` and keep the others until the next release."""
        held = [c for c in cycles if c[RELEASE] > clock]
        if held:
            self.open.put([tuple(c) for c in held])
            self.handle.registerTimer(min(c[RELEASE] for c in held))
        else:
            self.open.clear()
        return [c for c in cycles if c[RELEASE] <= clock]

    def handleInputRows(self, key, rows, timerValues):
        texts: dict = {}  # equal payloads share one text
        parts = [part.assign(value=[texts.setdefault(v, v) for v in part["value"]]) for part in rows]
        arrived = pd.concat(parts, ignore_index=True).sort_values(["arrival_ms", "partition", "offset"], kind="stable")
        columns = [arrived[c].astype("int64").tolist() for c in ("arrival_ms", "release_ms", "partition", "offset")]
        cycles = {c[0]: list(c) for c in self.open.get()}
        out = []
        for fp, value, a, r, p, o in zip(arrived["fingerprint"], arrived["value"], *columns):
            cyc = cycles.get(fp)
            if cyc is not None and a < cyc[RELEASE]:
                cyc[2:] = cyc[2] + 1, cyc[3], min(r, cyc[RELEASE]), p, o, value
            else:
                if cyc is not None:
                    out.append(cyc)
                cycles[fp] = [fp, cyc[1] + 1 if cyc else 1, 1, a, r, p, o, value]
        # no later row arrives before the last one of this micro-batch, so none joins a cycle released by then
        out += self._settle(cycles.values(), columns[0][-1])
        if out:
            yield pd.DataFrame(out, columns=CYCLE_FIELDS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        out = self._settle(list(self.open.get()), timerValues.getCurrentWatermarkInMs())
        if out:
            yield pd.DataFrame(out, columns=CYCLE_FIELDS)

    def close(self) -> None:
        pass


def first_delivery_fn(columns):
    """Group function for ``applyInPandasWithState``: pass the first delivery of each offset of a block only."""
    columns = list(columns)

    def run(key, batches, state):
        delivered = np.zeros(2**BLOCK_BITS, np.uint8)
        if state.exists:
            delivered = np.unpackbits(np.frombuffer(bytes(state.get[0]), np.uint8))
        best = None
        for rows in batches:
            rows = rows[delivered[rows["_bit"]] == 0]
            best = rows if best is None else pd.concat([best, rows], ignore_index=True)
            best = best.sort_values("_arrival_us", kind="stable").drop_duplicates("_bit")
        if best is None or best.empty:
            return
        delivered[best["_bit"]] = 1
        state.update((np.packbits(delivered).tobytes(),))
        yield best[columns]

    return run
