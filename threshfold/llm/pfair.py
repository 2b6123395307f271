"""Compute a proportionate-fair (Pfair) schedule of any length in parallel.

Block ``j`` of a source with normalized weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Earliest-deadline-first (EDF) scheduling meets every deadline, so in any prefix of the
schedule each source deviates from its target share by less than one block (Baruah et al., 1996).

Slots are partitioned into contiguous frames, one per task. The only state a frame needs is the ready queue at its
start, which holds at most one block per source. The queue size at any slot depends only on the release times, and
the blocks with the latest deadlines are the ones that remain queued. A first pass therefore summarizes each frame so
the queue can be propagated across frame boundaries, and a second pass assigns slots exactly as a sequential run would.
"""

import heapq
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Limit on the total number of blocks carried across frame boundaries, enforced by using fewer frames.
MAX_CARRIED_BLOCKS = 1_000_000
SLOT_COLUMNS = ("deadline", "source_no", "block_no", "release", "slot")
_SLOT_BATCH_SIZE = 1 << 16

# (deadline, source index, block index within the source, release slot)
Block = tuple[int, int, int, int]
# (blocks released in the same slot, minimum queue size from that slot until the next step)
Step = tuple[list[Block], int]


def earliest_deadline_first(
    weights: Sequence[int], frame: range, waiting: Sequence[Block] = ()
) -> Iterator[Block]:
    """Yield the block for each slot of ``frame``, given relative source ``weights``. Ties go to the earlier source."""
    ready_queue = sorted(waiting)
    for released in _iter_released_blocks(weights, frame):
        for block in released:
            heapq.heappush(ready_queue, block)
        yield heapq.heappop(ready_queue)


def compute_frame_steps(weights: Sequence[int], frame: range) -> list[Step]:
    """Return an initial step for ``frame``, plus one for each slot that releases blocks due after the frame ends."""
    period = sum(weights)
    queue_size = (
        sum(-(-frame.start * weight // period) for weight in weights if weight)
        - frame.start
    )
    arrivals, min_queue_sizes = [[]], [queue_size]
    for released in _iter_released_blocks(weights, frame):
        queue_size += len(released) - 1
        if due_after_frame := [block for block in released if block[0] > frame.stop]:
            arrivals.append(due_after_frame)
            min_queue_sizes.append(queue_size)
        min_queue_sizes[-1] = min(min_queue_sizes[-1], queue_size)
    return list(zip(arrivals, min_queue_sizes))


def waiting_after(waiting: Sequence[Block], steps: Sequence[Step]) -> list[Block]:
    """Return the ready queue at the end of a frame, given its initial queue and ``compute_frame_steps`` output."""
    ready_queue = sorted(waiting)
    for arrivals, min_queue_size in steps:
        for block in arrivals:
            heapq.heappush(ready_queue, block)
        while len(ready_queue) > min_queue_size:
            heapq.heappop(ready_queue)
    return ready_queue


def build_slot_table(
    spark: SparkSession, weights: Sequence[int], n_slots: int, n_tasks: int
) -> DataFrame:
    """Return the first ``n_slots`` of the schedule, with ``SLOT_COLUMNS``. The result is independent of ``n_tasks``."""
    n_frames = max(1, min(n_tasks, MAX_CARRIED_BLOCKS // max(len(weights), 1)))
    frames = [
        range(*bounds)
        for bounds in pairwise(n_slots * i // n_frames for i in range(n_frames + 1))
    ]
    frame_ids = spark.range(0, n_frames, numPartitions=n_frames)

    def summarize_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame_id in (
            frame_id for batch in batches for frame_id in batch["id"].to_pylist()
        ):
            yield pa.record_batch(
                {
                    "id": [frame_id],
                    "steps": [
                        pickle.dumps(compute_frame_steps(weights, frames[frame_id]))
                    ],
                }
            )

    summaries = sorted(
        frame_ids.mapInArrow(summarize_frames, "id long, steps binary").collect()
    )
    queues = accumulate(
        (pickle.loads(steps) for _, steps in summaries), waiting_after, initial=[]
    )
    broadcast_queues = spark.sparkContext.broadcast(list(queues))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame_id in (
            frame_id for batch in batches for frame_id in batch["id"].to_pylist()
        ):
            blocks = earliest_deadline_first(
                weights, frames[frame_id], broadcast_queues.value[frame_id]
            )
            rows = ((*block, slot) for block, slot in zip(blocks, frames[frame_id]))
            while batch_rows := list(islice(rows, _SLOT_BATCH_SIZE)):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*batch_rows)],
                    SLOT_COLUMNS,
                )

    return frame_ids.mapInArrow(
        assign_slots, ", ".join(f"{name} long" for name in SLOT_COLUMNS)
    )


def _iter_released_blocks(
    weights: Sequence[int], frame: range
) -> Iterator[list[Block]]:
    """Yield the list of blocks released at each slot of ``frame``."""
    period = sum(weights)
    pending_releases = defaultdict(list)

    def schedule_release(source_no: int, block_no: int) -> None:
        weight = weights[source_no]
        release_slot = block_no * period // weight
        pending_releases[release_slot].append(
            (-(-(block_no + 1) * period // weight), source_no, block_no, release_slot)
        )

    for source_no, weight in enumerate(weights):
        if weight:
            schedule_release(source_no, -(-frame.start * weight // period))
    for slot in frame:
        released = pending_releases.pop(slot, [])
        for _, source_no, block_no, _ in released:
            schedule_release(source_no, block_no + 1)
        yield released
