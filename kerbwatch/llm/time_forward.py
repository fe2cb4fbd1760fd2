"""Time-forward processing (Chiang et al., 1995): graph evaluation by forward message passing.

Node labels define a topological order, and nodes are visited in that order. Instead of doing
lookups, each node receives its inputs through a priority queue keyed by label, so all access is
sequential. The queue uses external memory: messages known in advance are ordered by Spark's shuffle
sort, which spills to disk. Each task merges that sorted run with a small heap of the messages sent
during the sweep.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import count

from pyspark.sql import Column, DataFrame

from kerbwatch.llm.tuples import map_tuples

Send = Callable[[tuple, tuple], None]
# Takes a node's label, its messages and a callback for sending messages. Returns output rows.
Visit = Callable[[tuple, list[tuple], Send], Iterable[tuple]]


class MessageQueue:
    """A (label, message) priority queue that merges a label-sorted ``stored`` run with a heap."""

    def __init__(self, stored: Iterable[tuple[tuple, tuple]]):
        self._stored = iter(stored)
        self._sent = []
        self._numbers = count()
        self._current = None

    def send(self, label: tuple, message: tuple) -> None:
        """Enqueue a message for a node that comes after the current one."""
        if self._current is not None and label <= self._current:
            raise ValueError(f"node {self._current} can't send back to {label}")
        heappush(self._sent, (label, next(self._numbers), message))

    def __iter__(self) -> Iterator[tuple[tuple, list[tuple]]]:
        """Yield (label, messages) in label order: stored messages first, then sent ones (FIFO)."""
        head = next(self._stored, None)
        while head or self._sent:
            label = self._current = min(
                entry[0] for entry in [head, *self._sent[:1]] if entry
            )
            messages = []
            while head and head[0] == label:
                messages.append(head[1])
                head = next(self._stored, None)
            while self._sent and self._sent[0][0] == label:
                messages.append(heappop(self._sent)[-1])
            yield label, messages


def sweep(
    df: DataFrame,
    message_cols: Sequence[str],
    label: Sequence[Column],
    tile: Sequence[Column],
    visit: Visit,
    columns: str,
) -> DataFrame:
    """Send each row's ``message_cols`` to the node given by ``label``, and visit nodes in order.

    ``visit`` returns rows matching the DDL schema ``columns``. The input is partitioned by
    ``tile``, so a node may only send messages to nodes in the same tile.
    """
    label_cols = {f"label_{i}": col for i, col in enumerate(label)}
    n_label_cols = len(label_cols)

    def process_partition(stored: Iterator[tuple]) -> Iterator[tuple]:
        queue = MessageQueue((row[:n_label_cols], row[n_label_cols:]) for row in stored)
        for node, messages in queue:
            yield from visit(node, messages, queue.send)

    messages_df = (
        df.repartition(*tile).withColumns(label_cols).select(*label_cols, *message_cols)
    )
    return map_tuples(
        messages_df.sortWithinPartitions(*label_cols), process_partition, columns
    )
