"""Find the hashes that each document shares with other documents, at a scale of about one hash per corpus word.

One Spark row per hash would be several times the size of the text, so (hash, document) pairs are shuffled in packed
blocks. They are bucketed first by hash, to count each hash's documents, and then by document. The number of buckets
scales with the corpus, which keeps each bucket small.

As in a radix sort, each shuffle splits the pairs at most ``FAN_OUT`` ways, so blocks stay full regardless of the bucket
count. Pairs are pre-aggregated before each shuffle and each hash is forwarded only once, so even a passage shared by a
third of all documents causes no bucket skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from dropvault.llm.batches import (
    iter_chunk_slices,
    pack_lists,
    run_start_mask,
    unpack_lists,
)
from dropvault.llm.frames import shuffle_partitions, materialize
from dropvault.llm.words import splitmix64

TEXT_BYTES_PER_BUCKET = 8 * 2**20
MAX_PAIRS_IN_MEMORY = 750_000
FAN_OUT = 2**15

# Maps texts to parallel arrays: each hash's row index, its value, and a second hash of the same content for routing.
Hasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

_BLOCK_SCHEMA = (
    "bucket long, recurring boolean, hashes binary, ids binary, targets binary"
)


@dataclass(frozen=True)
class BucketRouting:
    """A plan for routing pairs to ``buckets``. Each shuffle narrows a pair's bucket range to a width from ``spans``."""

    buckets: int
    spans: tuple[int, ...]

    @classmethod
    def to_at_least(cls, buckets: int) -> BucketRouting:
        """Build a routing to at least ``buckets`` buckets using the fewest shuffles, all with the same fan-out."""
        n_shuffles = next(n for n in count(1) if FAN_OUT**n >= buckets)
        fan_out = min(math.ceil(buckets ** (1 / n_shuffles)), FAN_OUT)
        return cls(
            fan_out**n_shuffles, tuple(fan_out**n for n in reversed(range(n_shuffles)))
        )

    def by_hash(
        self, step: int, hashes: np.ndarray, ids: np.ndarray, routing_keys: np.ndarray
    ) -> pa.RecordBatch:
        """Partition pairs that still need counting into blocks by routing key, for shuffle number ``step``."""
        return _partition_into_blocks(
            routing_keys % self.buckets, self.spans[step], False, hashes, ids
        )

    def by_document(
        self, step: int, hashes: np.ndarray, ids: np.ndarray
    ) -> pa.RecordBatch:
        """Partition recurring pairs into blocks by id, for shuffle number ``step`` of the by-document phase."""
        return _partition_into_blocks(
            splitmix64(ids.view(np.uint64)) % self.buckets,
            self.spans[step],
            True,
            hashes,
            ids,
        )


def find_shared_hashes(
    texts: DataFrame, hasher: Hasher, spare_first: bool
) -> DataFrame:
    """Return the sorted, packed ``hashes`` that each ``doc_id`` shares with another id, omitting ids with none.

    With ``spare_first``, only matches with smaller ids count. Rows with a null id or text are ignored.
    """
    texts = texts.select("doc_id", "text").dropna()
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    routing = BucketRouting.to_at_least(
        max(
            2 * shuffle_partitions(texts.sparkSession),
            text_bytes // TEXT_BYTES_PER_BUCKET,
        )
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, hashes, routing_keys in _pairs(batches, hasher):
            is_recurring, is_representative = _deduplicate_hashes(
                hashes, ids, spare_first
            )
            yield routing.by_document(0, hashes[is_recurring], ids[is_recurring])
            yield routing.by_hash(
                0,
                hashes[is_representative],
                ids[is_representative],
                routing_keys[is_representative],
            )

    # A pair's destination depends on its neighbours, so a retried task must see its rows in the same order.
    blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        aggregate_partition, _BLOCK_SCHEMA
    )
    for step in range(1, len(routing.spans) + 1):
        blocks = _count_in_buckets(blocks, routing, step, spare_first)
    for step in range(1, len(routing.spans)):
        blocks = _shuffle_by_document(blocks, routing, step)
    return materialize(
        blocks.groupBy("bucket").applyInArrow(
            _group_by_document, "doc_id long, hashes binary"
        ),
        "recurring",
    )


def _count_in_buckets(
    blocks: DataFrame, routing: BucketRouting, step: int, spare_first: bool
) -> DataFrame:
    """Find each bucket's recurring pairs and forward one pair per hash to shuffle number ``step``, if it exists."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        pending = bucket.filter(~pc.field("recurring"))
        hashes, ids = _contents(pending)
        is_recurring, is_representative = _deduplicate_hashes(hashes, ids, spare_first)
        output_batches = [
            routing.by_document(0, hashes[is_recurring], ids[is_recurring])
        ]
        if step < len(routing.spans):
            targets, _ = unpack_lists(pending["targets"], np.uint32)
            output_batches.append(
                routing.by_hash(
                    step,
                    hashes[is_representative],
                    ids[is_representative],
                    targets[is_representative],
                )
            )
        resolved = bucket.filter(pc.field("recurring")).cast(output_batches[0].schema)
        return pa.Table.from_batches([*output_batches, *resolved.to_batches()])

    return blocks.groupBy("bucket").applyInArrow(aggregate_bucket, _BLOCK_SCHEMA)


def _shuffle_by_document(
    blocks: DataFrame, routing: BucketRouting, step: int
) -> DataFrame:
    def repartition_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [routing.by_document(step, *_distinct_pairs(bucket))]
        )

    return blocks.groupBy("bucket").applyInArrow(repartition_bucket, _BLOCK_SCHEMA)


def _pairs(
    batches: Iterator[pa.RecordBatch], hasher: Hasher
) -> Iterator[list[np.ndarray]]:
    """Yield the ids, hashes and routing keys of sorted rows, about ``MAX_PAIRS_IN_MEMORY`` at a time."""
    buffer = []
    for batch in map(_drop_consecutive_duplicates, batches):
        for chunk in iter_chunk_slices(batch["text"]):
            rows, hashes, routing_keys = hasher(batch["text"][chunk])
            buffer.append(
                (batch["doc_id"][chunk].to_numpy()[rows], hashes, routing_keys)
            )
            if sum(len(ids) for ids, _, _ in buffer) >= MAX_PAIRS_IN_MEMORY:
                columns, buffer = [
                    np.concatenate(column) for column in zip(*buffer)
                ], []
                yield columns
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _drop_consecutive_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop rows equal to the previous row. They are redundant, and all their pairs would go to the same bucket."""
    is_new = run_start_mask(batch["doc_id"].to_numpy())
    if is_new.all():
        return batch
    is_new[1:] |= pc.not_equal(batch["text"][1:], batch["text"][:-1]).to_numpy(
        zero_copy_only=False
    )
    return batch.filter(is_new)


def _deduplicate_hashes(
    hashes: np.ndarray, ids: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the pairs that recur in the input and for one representative per hash, with its smallest id."""
    is_recurring, is_representative = np.zeros((2, len(hashes)), bool)
    order = np.argsort(hashes)
    is_new_hash = run_start_mask(hashes[order])
    ids = ids[order]
    starts = np.flatnonzero(is_new_hash)
    group = np.cumsum(is_new_hash) - 1
    above_min_id = ids > np.minimum.reduceat(ids, starts)[group]
    is_recurring[order] = (
        above_min_id
        if spare_first
        else np.logical_or.reduceat(above_min_id, starts)[group]
    )
    is_representative[order[~above_min_id][run_start_mask(group[~above_min_id])]] = True
    return is_recurring, is_representative


def _partition_into_blocks(
    targets: np.ndarray, span: int, recurring: bool, hashes: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Build one block per range of ``span`` buckets that contains ``targets``, assigned to any bucket in that range."""
    ranges = targets // span
    # A stable sort keeps the ids in runs, which compress well in the shuffle. 16 bits are enough to distinguish ranges.
    order = np.argsort(ranges.astype(np.uint16), kind="stable")
    ranges = ranges[order]
    hashes = hashes[order]
    ids = ids[order]
    starts = np.flatnonzero(run_start_mask(ranges))
    offsets = np.append(starts, len(order))
    buckets = ranges[starts].astype(np.int64) * span
    packed_targets = pa.nulls(len(starts), pa.binary())
    if span > 1:
        # The salt is independent of pair order, so a retried task picks the same bucket.
        salts = np.minimum.reduceat(hashes ^ splitmix64(ids.view(np.uint64)), starts)
        buckets += (splitmix64(salts) % span).view(np.int64)
        if not recurring:
            packed_targets = pack_lists(targets[order].astype(np.uint32), offsets)
    return pa.record_batch(
        {
            "bucket": buckets,
            "recurring": np.full(len(starts), recurring),
            "hashes": pack_lists(hashes, offsets),
            "ids": pack_lists(ids, offsets),
            "targets": packed_targets,
        }
    )


def _contents(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack_lists(blocks["hashes"], np.uint64)[0],
        unpack_lists(blocks["ids"], np.int64)[0],
    )


def _distinct_pairs(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and ids of the distinct pairs, sorted by id and then by hash."""
    hashes, ids = _contents(blocks)
    order = np.argsort(hashes)
    order = order[np.argsort(ids[order], kind="stable")]
    order = order[run_start_mask(ids[order], hashes[order])]
    return hashes[order], ids[order]


def _group_by_document(blocks: pa.Table) -> pa.Table:
    hashes, ids = _distinct_pairs(blocks)
    starts = np.flatnonzero(run_start_mask(ids))
    return pa.table(
        {
            "doc_id": ids[starts],
            "hashes": pack_lists(hashes, np.append(starts, len(ids))),
        }
    )
