from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabloom.llm import fingerprints
from tabloom.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    fingerprint_similarity,
)
from tabloom.llm.words import mix32
from tests.llm.samples import EDGE_CASE_DOCS, replace_random_words, prose
from tests.support import column, collect_rows

HIGH_PRECISION_MINHASH = OrderMinHash(slots=4_096)
TEXT = prose(1, 60)


def signature_similarity(left, right, minhash=HIGH_PRECISION_MINHASH):
    return np.mean(minhash.signature(left) == minhash.signature(right))


def collision_probability(left, right):
    """Return the probability that two k-mer occurrences from the union appear in both texts in the same order."""

    def iter_kmer_positions(text):
        padded = "\0" * 7 + text + "\0" * 8
        kmer_counts = Counter()
        for pos in range(len(text) + 8):
            kmer_counts[kmer := padded[pos : pos + 8]] += 1
            yield (kmer, kmer_counts[kmer]), pos

    left_kmers = dict(iter_kmer_positions(left))
    right_kmers = dict(iter_kmer_positions(right))
    shared_positions = [right_kmers[key] for key in left_kmers if key in right_kmers]
    union_size = len(left_kmers | right_kmers)
    return sum(
        a < b for n, a in enumerate(shared_positions) for b in shared_positions[n + 1 :]
    ) / (union_size * (union_size - 1) / 2)


@pytest.mark.parametrize(
    "other",
    [
        TEXT,
        replace_random_words(TEXT, 2, 0),
        replace_random_words(TEXT, 12, 0),
        TEXT[150:] + TEXT[:150],
        TEXT * 2,
        prose(2, 60),
        "",
    ],
    ids=[
        "equal",
        "few edits",
        "many edits",
        "halves swapped",
        "doubled",
        "unrelated",
        "empty",
    ],
)
def test_signature_similarity_approximates_collision_probability(other):
    assert signature_similarity(TEXT, other) == pytest.approx(
        collision_probability(TEXT, other), abs=0.03
    )


def test_detecting_reordering_requires_multiple_kmers_per_slot():
    text = prose(3, 2_000)
    swapped = text[len(text) // 2 :] + text[: len(text) // 2]
    assert (
        signature_similarity(text, swapped)
        < 0.6
        < 0.95
        < signature_similarity(text, swapped, OrderMinHash(picks=1, slots=512))
    )


def test_chunked_hashing_produces_same_signature(monkeypatch):
    expected = OrderMinHash().signature(TEXT)
    monkeypatch.setattr(fingerprints, "_CELLS_AT_ONCE", 1_000)
    assert OrderMinHash().signature(TEXT).tolist() == expected.tolist()


def test_edge_case_fingerprints_match_iff_texts_match(odd_docs, no_docs):
    rows = collect_rows(add_fingerprints(odd_docs))
    assert [(row["doc_id"], row["text"]) for row in rows] == EDGE_CASE_DOCS
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert not collect_rows(add_fingerprints(no_docs))


def test_similarity_is_fraction_of_matching_slots(frame):
    fingerprints_df = frame(
        "id int, other string", enumerate(["a" * 16, "a" * 15 + "b", "b" * 16, None])
    )
    assert column(
        fingerprints_df.withColumn(
            "near", fingerprint_similarity(lit("a" * 16), col("other"))
        ),
        "near",
    ) == [1, 0.5, 0, None]


@pytest.mark.parametrize("text", ["", "abababababababababab", TEXT])
def test_signature_combines_min_hash_kmers_in_text_order(text):
    def hash32(value):
        return int(mix32(np.array([value % 2**32], np.uint32))[0])

    minhash = OrderMinHash(slots=8, picks=3)
    step = 0x9E3779B1
    kmer_counts = Counter()
    occurrence_hashes = []
    kmers = minhash.kmers(text).tolist()
    for kmer in kmers:
        occurrence_hashes.append(hash32(kmer + kmer_counts[kmer] * step))
        kmer_counts[kmer] += 1
    for multiplier, slot in zip(minhash.multipliers.tolist(), minhash.signature(text)):
        min_hash_positions = sorted(
            range(len(kmers)),
            key=lambda pos: multiplier * occurrence_hashes[pos] % 2**32,
        )[:3]
        digest = multiplier
        for pos in sorted(min_hash_positions):
            digest = hash32(digest * step + kmers[pos])
        assert slot == digest
