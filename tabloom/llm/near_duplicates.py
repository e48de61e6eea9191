"""Group near-duplicate documents into classes using weighted MinHash.

Two texts are linked by an edge if their signatures share an LSH band and the weighted Jaccard similarity of their
TF-IDF shingles is at least the threshold. Classes are the connected components of that graph.

Candidate pairs are never enumerated. The most typical text in each LSH bucket is its leader, and a leader with all the
texts assigned to it forms a *candidate group*. A group is compared within one task or, if it is large, in partitions
that each include the leader. This resolves nearly all duplicates. The *unmatched* texts left outside the leader's class
are then compared with all other partitions, so no edge is missed regardless of bucket size. Before that second pass, an
exact prefix filter prunes texts that cannot link to another class, such as those that only share a template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tabloom.llm.components import connected_components
from tabloom.llm.corpus import unnest_input_columns, nest_input_columns, sanitize_text
from tabloom.llm.shingles import ShingleWeights
from tabloom.llm.stored import MaterializedFrame, join_narrow_lookup, store
from tabloom.llm.weighted_minhash import NO_BAND, LshBanding, WeightedSet, merge_classes
from tabloom.operators.joins import join_lookup
from tabloom.workspace import materialize

THRESHOLD = 0.8
PART_BYTES = 1 << 20
_MEMBER_BYTES = 1024


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate detector. ``threshold`` is inclusive, and ``part_bytes`` limits the comparison partition size."""

    threshold: float = THRESHOLD
    weights: ShingleWeights = ShingleWeights()
    banding: LshBanding = LshBanding()
    part_bytes: int = PART_BYTES

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (smallest id in the class) and ``class_size`` (class row count).

        Other columns are ignored. Null, empty and blank texts are duplicates of one another. Duplicate rows count as
        separate class members. A null id stays null, and is the class id only if the class has no other id. Empty input
        gives empty output. A very long text is weighted in full, in a block sized to fit it.
        """
        rows = self._keyed_rows(docs)
        classes = self._classes(docs, rows)
        return join_narrow_lookup(rows, classes.rows, "key", classes.count).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per class, keeping the row with the smallest id and all its columns."""
        classes = self._classes(docs, self._keyed_rows(docs))
        classified = join_narrow_lookup(
            nest_input_columns(docs, key=_text_key()),
            classes.rows,
            "key",
            classes.count,
        )
        representatives = classified.filter(
            "leads AND row.doc_id <=> class_id"
        ).dropDuplicates(["key"])
        return unnest_input_columns(
            classified.filter("leads IS NULL").unionByName(representatives)
        )

    @staticmethod
    def _keyed_rows(docs: DataFrame) -> DataFrame:
        return materialize(
            docs.select(
                "doc_id", _text_key().alias("key"), octet_length("text").alias("bytes")
            )
        )

    def _classes(self, docs: DataFrame, rows: DataFrame) -> MaterializedFrame:
        """Return ``(key, class_id, class_size, leads)`` for each text whose class has more than one row."""
        agg_exprs = (
            "min(doc_id) AS doc_id",
            "count(*) AS copies",
            "max(bytes) AS bytes",
        )
        texts, num_texts = store(rows.groupBy("key").agg(*map(expr, agg_exprs)))
        total_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
        keyed_texts = docs.select(
            _text_key().alias("key"), sanitize_text().alias("text")
        )
        shingle_sets = self.weights.weigh(
            keyed_texts, num_texts, total_bytes, self.threshold, self._sign
        )
        roots = self._link(
            store(
                shingle_sets, row_bytes=total_bytes // max(num_texts, 1) + _MEMBER_BYTES
            )
        )

        linked = roots.rows.selectExpr(
            "explode(array(node, root)) AS key", "root"
        ).distinct()
        members = store(
            join_narrow_lookup(texts, linked, "key", 2 * roots.count)
            .filter("copies > 1 OR root IS NOT NULL")
            .withColumn("root", coalesce("root", "key"))
        )
        first_doc = F.min(struct(isnull("doc_id"), "doc_id", "key"))
        classes = members.rows.groupBy("root").agg(
            first_doc.alias("first"), F.sum("copies").alias("class_size")
        )
        classified = join_narrow_lookup(members.rows, classes, "root", members.count)
        return store(
            classified.selectExpr(
                "key",
                "first.doc_id AS class_id",
                "class_size",
                "key = first.key AS leads",
            )
        )

    def _sign(self, shingle_sets: pa.Table) -> pa.Array:
        hash_inputs = (
            (WeightedSet.read(row), int.from_bytes(row["key"][:4]))
            for row in shingle_sets.to_pylist()
        )
        return pa.array(
            [self.banding.band_hashes(*args) for args in hash_inputs],
            pa.list_(pa.int64()),
        )

    def _link(self, shingle_sets: MaterializedFrame) -> MaterializedFrame:
        """Return ``(node, root)`` for every text connected to one with a smaller key."""
        groups = self._in_parts(self._followers(shingle_sets))
        members = groups.rows.selectExpr(
            "leader", "part", "explode(array(key, leader)) AS key"
        ).distinct()
        local_assignments = members.selectExpr(
            "leader", "part", "part AS other", "key", "key AS root", "true AS probes"
        )
        roots = connected_components(
            self._compare(local_assignments, shingle_sets.rows)
        )

        split_groups = groups.rows.filter("parts > 1")
        if not split_groups.count():
            return roots
        for key_col, root_col in (("key", "root"), ("leader", "leader_root")):
            split_groups = join_narrow_lookup(
                split_groups, roots.rows.toDF(key_col, root_col), key_col, roots.count
            )
            split_groups = split_groups.withColumn(
                root_col, coalesce(root_col, key_col)
            )
        unresolved_leaders = (
            split_groups.filter("root != leader_root").select("leader").distinct()
        )
        split_groups = store(
            join_narrow_lookup(
                split_groups, unresolved_leaders, "leader", groups.count, "inner"
            )
        )
        cross_assignments = self._stray_meetings(
            self._with_prospects(split_groups, shingle_sets.rows)
        )
        return connected_components(
            roots.rows.union(self._compare(cross_assignments, shingle_sets.rows))
        )

    def _with_prospects(
        self, groups: MaterializedFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Keep and repartition the members that pass the prefix filter (Xiao et al., 2008) against another class.

        Two texts at threshold ``t`` overlap in ``t`` of either text's weight, and in ``2t / (1 + t)`` of the smaller
        weight. Their rarest shared shingle is therefore in the long prefix of both and the short prefix of one.
        """
        long_overlap = self.threshold
        short_overlap = 2 * self.threshold / (1 + self.threshold)

        def compute_prefixes(rows: pa.Array) -> pa.Array:
            weighted_sets = map(WeightedSet.read, rows.to_pylist())
            prefixes = [
                (s.prefix(long_overlap).view(np.int32), len(s.prefix(short_overlap)))
                for s in weighted_sets
            ]
            return pa.array(
                prefixes, pa.struct({"long": pa.list_(pa.int32()), "short": pa.int32()})
            )

        prefix_udf = arrow_udf(compute_prefixes, "long array<int>, short int")
        members = groups.rows.select("key", "root").distinct().join(shingle_sets, "key")
        prefix_df = members.select(
            "key",
            "root",
            prefix_udf(struct("shingles", "weights", "total")).alias("prefix"),
        )
        entries = materialize(prefix_df).selectExpr(
            "key", "root", "prefix.short", "posexplode(prefix.long)"
        )
        shingle_flags = entries.groupBy("col").agg(
            expr("bool_or(pos < short) AND min(root) != max(root) AS promising")
        )
        candidates = (
            join_lookup(entries, shingle_flags.filter("promising"), ["col"], "inner")
            .select("key")
            .distinct()
        )
        return self._in_parts(
            join_narrow_lookup(
                groups.rows.drop("part", "parts"),
                candidates,
                "key",
                groups.count,
                "inner",
            )
        ).rows

    def _followers(self, shingle_sets: MaterializedFrame) -> DataFrame:
        """Return ``(leader, key, bytes)``, pairing each text with the leader of every bucket it belongs to."""
        size_bytes = octet_length("shingles") + octet_length("weights") + _MEMBER_BYTES
        banded = shingle_sets.rows.select(
            "key",
            "commonness",
            size_bytes.alias("bytes"),
            explode(array_remove("bands", NO_BAND)).alias("band"),
        )
        leaders = (
            banded.groupBy("band")
            .agg(
                F.max(struct("commonness", "key"))["key"].alias("leader"),
                F.count("*").alias("texts"),
            )
            .filter("texts > 1")
            .drop("texts")
        )
        members = join_narrow_lookup(
            banded,
            leaders,
            "band",
            shingle_sets.count * self.banding.bands // 2,
            "inner",
        )
        return (
            members.filter("key != leader").select("leader", "key", "bytes").distinct()
        )

    def _in_parts(self, members: DataFrame) -> MaterializedFrame:
        """Add ``parts``, the partition count of each candidate group, and ``part``, each text's hash partition."""
        members, count = store(members)
        part_counts = members.groupBy("leader").agg(
            ceil(F.sum("bytes") / self.part_bytes).alias("parts")
        )
        joined = join_narrow_lookup(
            members, part_counts.filter("parts > 1"), "leader", count
        ).fillna({"parts": 1})
        return store(joined.withColumn("part", pmod(xxhash64("key"), "parts")))

    def _stray_meetings(self, groups: DataFrame) -> DataFrame:
        """Pair each partition of a group's unmatched texts (the probe side) with each partition of the full group."""
        groups = groups.withColumnsRenamed({"part": "other", "parts": "others"})
        unmatched, count = self._in_parts(groups.filter("root != leader_root"))
        targets = join_narrow_lookup(
            groups,
            unmatched.select("leader", "parts").distinct(),
            "leader",
            count,
            "inner",
        )
        id_cols = ("leader", "key", "root")
        return unmatched.selectExpr(
            *id_cols,
            "part",
            "explode(sequence(0, others - 1)) AS other",
            "true AS probes",
        ).union(
            targets.selectExpr(
                *id_cols,
                "explode(sequence(0, parts - 1)) AS part",
                "other",
                "false AS probes",
            )
        )

    def _compare(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Compare the texts assigned to each ``(leader, part, other)`` and return the resulting edges."""
        partition_cols = ["leader", "part", "other"]
        threshold = self.threshold

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            edges = [
                edge
                for _, group in groupby(rows, itemgetter(*partition_cols))
                for edge in _link_duplicate_classes(list(group), threshold)
            ]
            yield pa.RecordBatch.from_pylist(
                edges, pa.schema({"node": pa.binary(), "root": pa.binary()})
            )

        return (
            assignments.join(shingle_sets, "key")
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, desc("commonness"), "key")
            .mapInArrow(find_edges, "node binary, root binary")
        )


def _text_key() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def _link_duplicate_classes(rows: list[dict], threshold: float) -> list[dict]:
    """Return edges linking each class in ``rows`` to the smallest root it is connected to."""
    roots = sorted({row["root"] for row in rows})
    label_by_root = {root: label for label, root in enumerate(roots)}
    old_labels = np.array([label_by_root[row["root"]] for row in rows])
    shingle_sets = [WeightedSet.read(row) for row in rows]
    bands = np.array([row["bands"] for row in rows])
    new_labels = merge_classes(
        shingle_sets,
        bands,
        old_labels,
        [i for i, row in enumerate(rows) if row["probes"]],
        threshold,
    )
    return [
        {"node": roots[old], "root": roots[new]}
        for old, new in set(zip(old_labels, new_labels))
        if old != new
    ]
