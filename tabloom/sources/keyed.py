"""Hash-bucketed Parquet tables with one current row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from tabloom.functions.sql import quote
from tabloom.operators.ordering import top_n_per_group
from tabloom.sources import files
from tabloom.sources.journal import Journal
from tabloom.sources.tables import enforce_schema, read_partitions, create_local_df

# Number of segments in a tier that are compacted into one segment of the next tier.
PIECES_PER_TIER = 4

# Maps each bucket to its segments, oldest first, as [load ID, tier].
BucketSegments = dict[str, list[list[int]]]


@dataclass(frozen=True)
class BucketManifest:
    """The segments in each bucket and the ID of the last merged batch."""

    buckets: int
    delivery: int = -1
    next_folder: int = 0
    pieces: BucketSegments = field(default_factory=dict)


class KeyedTable:
    """A single-writer table that applies numbered batches of upserts.

    Each batch adds one segment to every affected bucket and leaves the others unchanged. Tiered compaction of the
    newest segments keeps the count per bucket low and rewrites each row a logarithmic number of times. A key lookup
    reads one bucket. ``buckets`` is fixed by the first batch and defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = keys
        initial = BucketManifest(
            buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._journal = Journal(spark, f"{path}/_layout", initial)

    def merge(self, updates_df: DataFrame, delivery: int) -> None:
        """Upsert a batch containing at most one row per key. A replayed batch leaves the table unchanged."""
        if delivery <= self._journal.read().delivery:
            # A stateful stream only rebuilds its state if the replayed batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
            return
        manifest, load_id = self._write(enforce_schema(updates_df, self.columns))
        written_paths = files.matching(
            self.spark, f"{self.path}/_load={load_id}", "_bucket=*"
        )
        updated_buckets = (path.rpartition("=")[2] for path in written_paths)
        segments = manifest.pieces | {
            bucket: [*manifest.pieces.get(bucket, []), [load_id, 0]]
            for bucket in updated_buckets
        }
        segments = self._fold(segments)
        self._journal.update(
            lambda manifest: replace(manifest, delivery=delivery, pieces=segments)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Only buckets with multiple segments are shuffled."""
        bucket_segments = self._journal.read().pieces
        compacted_df = self._scan(
            {
                bucket: segments
                for bucket, segments in bucket_segments.items()
                if len(segments) == 1
            }
        ).drop("_load")
        uncompacted = {
            bucket: segments
            for bucket, segments in bucket_segments.items()
            if len(segments) > 1
        }
        return (
            compacted_df.union(self._newest(self._scan(uncompacted)))
            if uncompacted
            else compacted_df
        )

    def get(self, *key: object) -> DataFrame:
        """Return the latest row for a key, or an empty DataFrame if the key is not found."""
        manifest = self._journal.read()
        values = [
            lit(value).cast(self.columns[name])
            for name, value in zip(self.keys, key, strict=True)
        ]
        bucket = str(
            create_local_df(self.spark, [(0,)], "one int")
            .select(_bucket(values, manifest))
            .first()[0]
        )
        df = self._scan({bucket: manifest.pieces.get(bucket, [])})
        for name, value in zip(self.keys, values):
            df = df.filter(col(quote(name)).eqNullSafe(value))
        return self._newest(df)

    def _fold(self, pieces: BucketSegments) -> BucketSegments:
        """Compact the newest segments of every bucket with a full tier in a single job."""
        plans = {
            bucket: plan
            for bucket, segments in pieces.items()
            if (plan := _plan_compaction(segments))[1]
        }
        if not plans:
            return pieces
        to_compact = {
            bucket: pieces[bucket][num_retained:]
            for bucket, (num_retained, _) in plans.items()
        }
        _, load_id = self._write(self._newest(self._scan(to_compact)))
        return pieces | {
            bucket: [*pieces[bucket][:num_retained], [load_id, tier]]
            for bucket, (num_retained, tier) in plans.items()
        }

    def _write(self, rows: DataFrame) -> tuple[BucketManifest, int]:
        manifest = self._journal.update(
            lambda manifest: replace(manifest, next_folder=manifest.next_folder + 1)
        )
        load_id = manifest.next_folder - 1
        keys = [col(quote(name)) for name in self.keys]
        bucketed_df = rows.withColumn("_bucket", _bucket(keys, manifest)).repartition(
            "_bucket"
        )
        bucketed_df.sortWithinPartitions("_bucket", *keys).write.parquet(
            f"{self.path}/_load={load_id}", partitionBy=["_bucket"]
        )
        return manifest, load_id

    def _scan(self, pieces: BucketSegments) -> DataFrame:
        paths = [
            f"_load={load_id}/_bucket={bucket}"
            for bucket, segments in pieces.items()
            for load_id, _ in segments
        ]
        columns = {**self.columns, "_load": "bigint", "_bucket": "int"}
        return read_partitions(self.spark, self.path, paths, columns).drop("_bucket")

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(
            rows, list(map(quote, self.keys)), [desc("_load")], 1
        ).drop("_load")


def _bucket(key: Sequence[Column], manifest: BucketManifest) -> Column:
    return pmod(xxhash64(*key), lit(manifest.buckets)).cast("int")


def _plan_compaction(segments: list[list[int]]) -> tuple[int, int]:
    """Return the number of segments to retain and the target tier for the rest (0 if no compaction is needed)."""
    tiers = [tier for _, tier in segments]
    target_tier = 0
    while tiers.count(target_tier) >= PIECES_PER_TIER:
        target_tier += 1
        tiers[-PIECES_PER_TIER:] = [target_tier]
    return len(tiers) - 1, target_tier
