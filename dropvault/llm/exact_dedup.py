"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is deduplicated independently and committed as an immutable *snapshot*: its distinct texts in Parquet,
bucketed by a 64-bit digest, and binary fuse filters of those digests. A later batch probes each snapshot's filters with
its digests. Only the candidates that pass are joined to that snapshot's texts and compared byte for byte. Both sides
use the same bucketing, so stored texts are never reshuffled.

Two texts are duplicates if they are identical after ASCII lowercasing.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from dropvault.llm.frames import (
    materialize_and_clean_up,
    select_hashed_texts,
    select_doc_keys,
    deduplicate_by_doc_keys,
    eager_shuffle_cleanup,
    scratch_path,
    shuffle_partitions,
    materialize,
    with_arrow_columns,
)
from dropvault.llm.fuse_filter import FINGERPRINT_DTYPE, FuseFilter
from dropvault.operators.joins import lookup, union_all
from dropvault.session import create_empty_df
from dropvault.storage import Folder

KEYS_PER_FILTER = 1_000_000

_MANIFEST = "snapshot.json"
_TABLE_SCHEMAS = {
    "texts": "digest long, body binary, sha256 binary",
    "members": "doc_id long, text_hash long, sha256 binary, row_no long",
    "filters": "shard long, seed long, segment_length long, fingerprints binary",
    "repeats": "sha256 binary, origin int",
}


@dataclass(frozen=True)
class Snapshot:
    """One committed batch, stored as four tables:

    - ``texts``: the distinct lowercased texts.
    - ``members``: the input rows, each referencing its text in this batch by SHA-256.
    - ``filters``: one fuse filter per digest shard.
    - ``repeats``: the texts found in an earlier snapshot, with that snapshot's number.
    """

    folder: Folder
    number: int
    buckets: int
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        """Open a committed snapshot. A partially written snapshot has no manifest and can't be opened."""
        folder = Folder(spark, path)
        return cls(folder, **json.loads(folder.read_text(_MANIFEST)))

    def table(self, name: str) -> DataFrame:
        """Read one of the snapshot's tables as plain Parquet."""
        return _read_table(self.folder, name)

    def bucketed_texts(self) -> DataFrame:
        """Read ``texts`` through a temporary catalog entry so that the optimizer can use its bucketing."""
        spark = self.folder.spark
        name = _temp_table_name()
        storage_clause = (
            f"USING parquet CLUSTERED BY (digest) INTO {self.buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({_TABLE_SCHEMAS['texts']}) {storage_clause} LOCATION {{path}}",
            path=(self.folder / "texts").matches()[0],
        )
        texts = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return texts


def write_snapshot(
    docs: DataFrame, path: str, previous: Sequence[Snapshot] = ()
) -> Snapshot:
    """Write a batch's ``doc_id`` and ``text`` to a new snapshot at ``path``, matched against all ``previous`` ones."""
    spark = docs.sparkSession
    rows = select_hashed_texts(docs)
    folder = Folder(spark, path)
    buckets = previous[-1].buckets if previous else shuffle_partitions(spark)

    def hash_texts(texts: pa.Array) -> list:
        return [
            [
                hashlib.sha256(body).digest()
                for body in _normalize_texts(texts).to_pylist()
            ]
        ]

    members = with_arrow_columns(rows, [col("text")], "sha256 binary", hash_texts).drop(
        "text"
    )
    members.withColumn("row_no", monotonically_increasing_id()).write.parquet(
        (folder / "members").path
    )
    _write_texts(rows, folder, buckets)

    digests = _read_table(folder, "texts").select("digest")
    n_texts = digests.count()
    manifest = {
        "number": 1 + max((snapshot.number for snapshot in previous), default=-1),
        "buckets": buckets,
        "shards": max(2 * buckets, math.ceil(n_texts / KEYS_PER_FILTER)),
    }
    snapshot = Snapshot(folder, **manifest)
    by_shard = digests.withColumn("shard", pmod("digest", snapshot.shards)).groupBy(
        "shard"
    )
    by_shard.applyInArrow(_build_filter, _TABLE_SCHEMAS["filters"]).write.parquet(
        (folder / "filters").path
    )

    matches = [
        _find_exact_matches(
            snapshot,
            materialize(prefilter_digests(digests, n_texts, old), "positives"),
            old,
        )
        for old in previous
    ]
    duplicates = union_all(
        [create_empty_df(spark, {"sha256": "binary", "origin": "int"}), *matches]
    )
    duplicates.groupBy("sha256").agg(F.min("origin").alias("origin")).write.parquet(
        (folder / "repeats").path
    )
    folder.publish_text(_MANIFEST, json.dumps(manifest))
    return snapshot


def prefilter_digests(
    digests: DataFrame, n_digests: int, snapshot: Snapshot
) -> DataFrame:
    """Return the digests that pass the snapshot's filters. ``n_digests`` is the approximate input row count.

    Digests are shuffled by shard, so no filter is broadcast. If they far outnumber the snapshot's digests, each shard
    is salted into multiple slices.
    """
    n_slices = max(1, math.ceil(n_digests / snapshot.shards / KEYS_PER_FILTER))
    probes = digests.withColumns(
        {
            "shard": pmod("digest", snapshot.shards),
            "slice": pmod(F.hash("digest"), n_slices),
        }
    )
    filters = snapshot.table("filters").withColumn(
        "slice", explode(sequence(lit(0), lit(n_slices - 1)))
    )
    cogrouped = probes.groupBy("shard", "slice").cogroup(
        filters.groupBy("shard", "slice")
    )
    return cogrouped.applyInArrow(_probe_filter, "digest long")


def resolve_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Group duplicates across all snapshots and select one row to keep per group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for every row. A group
    is keyed by a text and the first snapshot that contains it, and includes its byte-for-byte matches from every batch.
    """
    members = union_all(
        lookup(
            snapshot.table("members"), snapshot.table("repeats"), ["sha256"]
        ).withColumns(
            {
                "origin": coalesce("origin", lit(snapshot.number)),
                "standing": struct(
                    "doc_id",
                    "text_hash",
                    lit(snapshot.number).alias("number"),
                    "row_no",
                ),
            }
        )
        for snapshot in snapshots
    )
    groups = members.groupBy("origin", "sha256").agg(
        F.max("standing").alias("keeper"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["origin", "sha256"], "inner").select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("standing") == col("keeper")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        "text_hash",
    )


def exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return the ``resolve_duplicates`` report for a whole corpus.

    The corpus is written as ``n_batches`` scratch snapshots so that only one batch is shuffled at a time.

    Each duplicate group keeps exactly one row, the one with the largest ``doc_id``. Null text is treated as empty, and
    null ids sort lowest. Rows that tie on id count separately, and one of them is kept. Other columns are ignored.
    """
    snapshots: list[Snapshot] = []
    for batch_id in range(n_batches):
        batch = docs.where(pmod(xxhash64("doc_id"), n_batches) == batch_id)
        snapshots.append(
            write_snapshot(
                batch, scratch_path(docs.sparkSession, "snapshot"), snapshots
            )
        )
    return resolve_duplicates(snapshots)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the rows selected by ``exact_duplicates`` with all their columns."""
    return deduplicate_by_doc_keys(
        docs,
        materialize_and_clean_up(
            lambda: select_doc_keys(exact_duplicates(docs), "kept"), "kept"
        ),
    )


def _read_table(folder: Folder, name: str) -> DataFrame:
    return folder.spark.read.schema(_TABLE_SCHEMAS[name]).parquet((folder / name).path)


def _temp_table_name() -> str:
    return f"snapshot_{uuid.uuid4().hex}"


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.fill_null("")).cast(pa.binary())


def _write_texts(rows: DataFrame, folder: Folder, buckets: int) -> None:
    def dedup_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"body": pc.unique(_normalize_texts(batch["text"]))})
            for batch in batches
        )

    bodies = (
        rows.select("text")
        .mapInArrow(dedup_each_batch, "body binary")
        .withColumn("digest", _digest("body"))
    )
    texts = (
        bodies.repartition(buckets, "digest")
        .distinct()
        .withColumn("sha256", unhex(sha2("body", 256)))
    )
    name = _temp_table_name()
    # Bucketed writes require a named table. Setting a path makes it external, so dropping the table keeps the files.
    with eager_shuffle_cleanup(folder.spark):
        texts.write.bucketBy(buckets, "digest").saveAsTable(
            name, "parquet", path=f"{folder.matches()[0]}/texts"
        )
    folder.spark.sql(f"DROP TABLE {name}")


def _digest(body: str) -> Column:
    return xxhash64(body)


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(shard["digest"].to_numpy())
    row = fuse_filter._asdict() | {
        "shard": shard["shard"][0].as_py(),
        "fingerprints": fuse_filter.fingerprints.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    digests = probes["digest"].to_numpy()
    is_candidate = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        fingerprints = np.frombuffer(row["fingerprints"], FINGERPRINT_DTYPE)
        is_candidate = FuseFilter(
            row["seed"], row["segment_length"], fingerprints
        ).may_contain(digests)
    return pa.table({"digest": digests[is_candidate]})


def _find_exact_matches(
    new: Snapshot, candidate_digests: DataFrame, old: Snapshot
) -> DataFrame:
    candidates = new.bucketed_texts().join(candidate_digests, "digest", "left_semi")
    existing = old.bucketed_texts().select("digest", col("body").alias("known"))
    # Use between() because an equality would become a join key, and the keys would no longer match the bucketing.
    bytes_equal = col("body").between(col("known"), col("known"))
    return (
        candidates.join(existing, "digest")
        .where(bytes_equal)
        .select("sha256", lit(old.number).alias("origin"))
    )
