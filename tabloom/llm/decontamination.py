"""Detect benchmark contamination in training text using a persisted positional inverted index.

The index is partitioned by document: each segment holds the posting lists for a few megabytes of consecutive texts.
This avoids a shuffle at build time and bounds each posting list by its segment size, even for frequent terms. Any
number of benchmarks can then be checked without rescanning the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabloom.llm.corpus import sanitize_text
from tabloom.llm.postings import (
    Phrases,
    PostingLists,
    build_inverted_index,
    split_terms,
)
from tabloom.llm.tasks import (
    run_offsets,
    positions_in_runs,
    prepare_workers,
    iter_slices,
    make_text_udf,
)
from tabloom.operators import joins
from tabloom.operators.joins import grid_join, join_lookup
from tabloom.workspace import materialize, resolve_output_folder

SEGMENT_BYTES = 16 << 20
# Approximate number of benchmark words per query batch. A task searches one segment for one batch.
BATCH_WORDS = 200_000
WINDOW_WORDS = 10

# Each row is a term's posting list within a segment or, if the term is null, the segment's document directory.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "occurrences": pa.int64(),
        "gaps": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_SPAN_SCHEMA = pa.schema(
    dict.fromkeys(
        ("segment", "slot", "doc_id", "item_id", "start", "end", "inserted"), pa.int64()
    )
)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of word positions in a corpus.

    A word is a maximal run of ASCII letters, digits and non-ASCII characters; only A-Z are case-folded. Corpus rows
    are keyed by ``segment`` and ``slot``, so duplicate rows and rows with null or duplicate ids remain distinct.
    """

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Build an index from the ``doc_id`` and ``text`` columns and write it to a new folder.

        Other columns are ignored. Null texts have no words, and empty input produces an empty index. Texts are never
        split across segments: a very long text enlarges its segment and needs about 15 times its size in memory.
        """
        spark = docs.sparkSession
        prepare_workers(spark)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, rows in enumerate(
                _iter_segments(batches, segment_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield from _index_segment(segment_id, rows)

        folder = resolve_output_folder(spark, path)
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        texts.mapInArrow(
            index_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(folder)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path))

    @property
    def postings(self) -> DataFrame:
        return self.table.filter("term IS NOT NULL").select(
            "segment", "term", "occurrences", "gaps"
        )

    @property
    def documents(self) -> DataFrame:
        entries = self.table.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, lengths)) AS (slot, entry)"
        )
        return entries.selectExpr(
            "segment", "slot", "entry.doc_ids AS doc_id", "entry.lengths AS n_words"
        )

    def search(
        self, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Return the document spans that match sliding windows of the benchmark items (``item_id``, ``text``).

        A window is ``width`` consecutive words of an item, or the whole item if it is shorter; null items and items
        without words have no windows. A window matches when its words appear in order with at most ``slop`` extra
        words between them. Overlapping matches are merged: each row is a word range [``start``, ``end``) covered by
        matches with ``inserted`` extra words each (0 for exact matches). Identical items are deduplicated, and
        different items that share an id are searched separately.
        """
        spark = items.sparkSession
        tokenize = make_text_udf(spark, split_terms, "array<string>")
        queries = items.select(
            col("item_id").cast("bigint"), tokenize(sanitize_text()).alias("terms")
        ).distinct()
        queries = materialize(queries.withColumn("item", monotonically_increasing_id()))
        num_batches = math.ceil(
            (queries.agg(F.sum(F.size("terms"))).first()[0] or 1) / BATCH_WORDS
        )
        queries = queries.withColumn("batch", pmod(xxhash64("item"), lit(num_batches)))

        postings = self._lists_of(
            materialize(
                queries.selectExpr("batch", "explode(terms) AS term").distinct()
            )
        )
        term_counts = materialize(postings.drop("gaps"))
        # Prune segments: search for an item only in those that contain the rarest term of one of its windows.
        candidates = grid_join(
            term_counts,
            _select_rarest_terms(queries, term_counts, width),
            ["batch", "term"],
        ).select("segment", "item")
        candidate_queries = join_lookup(
            candidates.distinct(), queries, ["item"], "inner"
        )

        def search_segment(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            return (
                _search_segment(index_rows, query_rows, width, slop)
                if len(query_rows)
                else _SPAN_SCHEMA.empty_table()
            )

        directories = self.table.filter("doc_ids IS NOT NULL").selectExpr(
            "segment",
            "doc_ids",
            "lengths",
            f"explode(sequence(0L, {num_batches - 1})) AS batch",
        )
        segments = postings.drop("occurrences").unionByName(
            directories, allowMissingColumns=True
        )
        group_keys = ("segment", "batch")
        segment_queries = candidate_queries.selectExpr(
            "segment AS visited", "batch AS travelling", "item_id", "terms"
        )
        cogrouped = segments.groupBy(*group_keys).cogroup(
            segment_queries.groupBy("visited", "travelling")
        )
        return cogrouped.applyInArrow(search_segment, from_arrow_schema(_SPAN_SCHEMA))

    def contamination(
        self, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Return each indexed row's word count (``n_words``), words covered by matches (``n_hit``) and matching items.

        ``item_ids`` is sorted and deduplicated. Items with a null id count toward ``n_hit`` but are not listed.
        """
        row_keys = ["segment", "slot"]
        preceding_spans = (
            Window.partitionBy(row_keys)
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = col("end") - greatest(
            "start", F.max("end").over(preceding_spans)
        )
        hits = (
            self.search(items, width, slop)
            .withColumn("added", greatest(newly_covered, lit(0)))
            .groupBy(row_keys)
            .agg(
                F.sum("added").alias("n_hit"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        return self.documents.join(hits.hint("merge"), row_keys, "left").selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )

    def _lists_of(self, query_terms: DataFrame) -> DataFrame:
        """Fetch the terms' posting lists. Frequent terms cause skew, so use a grid join when unable to broadcast."""
        if joins.estimate_size_bytes(query_terms) <= joins.BROADCAST_BYTES:
            return self.postings.join(broadcast(query_terms), "term")
        return grid_join(self.postings, query_terms, ["term"])


def _iter_segments(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], size // 8 + 1):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _index_segment(segment_id: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    terms = split_terms(rows["text"])
    directory = {
        "doc_ids": [rows["doc_id"].to_pylist()],
        "lengths": [terms.value_lengths().to_pylist()],
    }
    for columns in (directory, build_inverted_index(terms.values)):
        num_rows = len(next(iter(columns.values())))
        null_columns = {
            field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
        }
        yield pa.record_batch(
            null_columns | columns | {"segment": np.full(num_rows, segment_id)},
            _INDEX_SCHEMA,
        )


def _select_rarest_terms(
    items: DataFrame, term_counts: DataFrame, width: int
) -> DataFrame:
    """Select the term with the lowest corpus frequency in each window, deduplicated per item."""
    corpus_counts = term_counts.groupBy("batch", "term").agg(
        F.sum("occurrences").alias("occurrences")
    )
    item_terms = items.selectExpr(
        "item", "batch", "size(terms) AS length", "posexplode(terms) AS (place, term)"
    )
    window = Window.partitionBy("item").orderBy("place").rowsBetween(0, width - 1)
    rarest_term = F.min(struct(coalesce("occurrences", lit(0)), "term")).over(window)[
        "term"
    ]
    windows = join_lookup(item_terms, corpus_counts, ["batch", "term"]).withColumn(
        "term", rarest_term
    )
    complete_windows = windows.filter(f"place <= greatest(length - {width}, 0)")
    return materialize(complete_windows.select("item", "batch", "term").distinct())


def _search_segment(
    segment: pa.Table, items: pa.Table, width: int, slop: int
) -> pa.Table:
    is_posting_list = segment["term"].is_valid()
    postings = segment.filter(is_posting_list)
    directory = segment.filter(pc.invert(is_posting_list))
    doc_offsets = run_offsets(pc.list_flatten(directory["lengths"]).to_numpy())

    term_ids = (
        pc.index_in(pc.list_flatten(items["terms"]), postings["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = pc.list_value_length(items["terms"]).to_numpy()
    window_counts = np.maximum(lengths - width + 1, 1)
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    phrases = Phrases(
        term_ids,
        run_offsets(lengths)[item_indices] + positions_in_runs(window_counts),
        np.minimum(lengths, width)[item_indices],
    )

    spans = []
    for phrase, start, end in PostingLists(postings["gaps"]).find(phrases, slop):
        within_doc = end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        span_key = (
            item_indices[phrase] * (slop + 1) + end - start - phrases.lengths[phrase]
        )
        spans.append(
            _merge_overlapping_spans(
                span_key[within_doc], start[within_doc], end[within_doc]
            )
        )
    span_key, start, end = _merge_overlapping_spans(*map(np.concatenate, zip(*spans)))
    slot = np.searchsorted(doc_offsets, start, "right") - 1
    columns = {
        "segment": pa.repeat(directory["segment"][0], len(slot)),
        "slot": slot,
        "doc_id": pc.list_flatten(directory["doc_ids"]).take(slot),
        "item_id": items["item_id"].take(span_key // (slop + 1)),
        "start": start - doc_offsets[slot],
        "end": end - doc_offsets[slot],
        "inserted": span_key % (slop + 1),
    }
    return pa.table(columns, _SPAN_SCHEMA)


def _merge_overlapping_spans(
    kind: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans that share the grouping key ``kind``."""
    order = np.lexsort((start, kind))
    kind, start, group_offset = kind[order], start[order], kind[order] << 32
    max_end = np.maximum.accumulate(group_offset + end[order])
    is_span_start = group_offset + start >= np.append(0, max_end)[:-1]
    return (
        kind[is_span_start],
        start[is_span_start],
        (max_end - group_offset)[np.roll(is_span_start, -1)],
    )
