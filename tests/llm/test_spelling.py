import random
import re
from collections import Counter
from itertools import combinations, permutations
from os.path import commonprefix

import pytest

from tabloom.llm import queries
from tabloom.llm.partenum import PartEnum
from tabloom.llm.spelling import SpellingVariants
from tabloom.operators import joins
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_DOCS
from tests.support import assert_same_rows, read_table_rows


def is_one_edit_apart(a, b):
    if (
        a == b
        or abs(len(a) - len(b)) > 1
        or (a[0] != b[0] and a[-1] != b[-1] and len(a) > 1)
    ):
        return False
    pos = len(commonprefix([a, b]))
    return a[pos + 1 :] in (b[pos + 1 :], b[pos:]) or a[pos:] == b[pos + 1 :]


def brute_force_groups(counts):
    """Compute the expected spelling variant groups by comparing all pairs of words."""
    rows = {}
    for word, n in sorted(counts.items(), key=lambda entry: -entry[1]):
        near = sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        root = rows[form]["root"] if form else word
        rows[word] = {
            "word": word,
            "form": form,
            "root": root,
            "n": n,
            "n_near": len(near),
            "form_n": counts.get(form),
        }
    return list(rows.values())


def count_words(texts):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    return {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}


@pytest.mark.parametrize(
    "signatures", [PartEnum(), PartEnum(2, 3), PartEnum(3, 1)], ids=str
)
def test_at_least_one_projection_excludes_all_differing_parts(signatures):
    for distance in (1, 2):
        for differing in combinations(
            range(signatures.partitions * signatures.parts), distance
        ):
            assert any(
                set(differing).isdisjoint(projection)
                for projection in signatures.projections(distance)
            )


def test_signature_join_finds_exactly_the_multisets_one_edit_apart(frame):
    rng = random.Random(4)
    multisets = {
        "".join(sorted(rng.choices("aiqbéñ😀", k=rng.randint(1, 6))))
        for _ in range(400)
    }
    expected = []
    for left, right in permutations(multisets, 2):
        removed, added = (
            "".join((Counter(a) - Counter(b)).elements())
            for a, b in ((left, right), (right, left))
        )
        if len(removed) == 1 >= len(added) and removed > added:
            expected.append((left, removed, added))
    actual = PartEnum(2, 3).exchanges(frame("letters string", zip(multisets)))
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_groups_match_brute_force_with_skewed_anagrams_and_signatures(
    frame, large_lookups, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 6)
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("aaiéÉ", k=rng.randint(3, 6))): rng.choice([1, 1, 5, 6, 30])
        for _ in range(700)
    }
    grouped = SpellingVariants(min_length=3, min_count=1).group(
        frame("word string", zip(Counter(counts).elements()))
    )
    assert_same_rows(grouped, brute_force_groups(counts))


def test_grouping_handles_ties_thresholds_and_chained_variants(frame):
    chain = {
        "stepaaaa": 5,
        "stepaaab": 25,
        "stepaabb": 125,
        "stepabbb": 625,
        "stepbbbb": 3_125,
        "stepbbbbb": 15_625,
    }
    counts = chain | {
        "tiedupx": 5,
        "tiedupz": 25,
        "tiedupé": 25,
        "almosta": 5,
        "almostb": 24,
    }
    counts |= {"swapab": 5, "swapba": 99}
    text = " ".join(Counter(counts | {"almostc": 4, "stepa": 9}).elements()).title()
    variants = SpellingVariants()
    rows = {
        row.word: row
        for row in variants.group(
            variants.occurrences(frame(DOCS_SCHEMA, [(1, text)]))
        ).collect()
    }
    assert_same_rows(
        [row.asDict() for row in rows.values()], brute_force_groups(counts)
    )
    assert (rows["stepaaaa"].root, rows["tiedupx"].form, rows["almosta"].form) == (
        "stepbbbbb",
        "tiedupz",
        None,
    )
    assert rows["swapab"].n_near == 0


def test_grouping_handles_edge_case_documents_and_very_long_words(frame, odd_docs):
    long_words = [(30, f"{'ab' * 1_500} {'ab' * 700}b{'ab' * 799} ÀÀÀÀÀÀ àààààà " * 5)]
    docs = odd_docs.unionByName(
        frame(DOCS_SCHEMA, long_words), allowMissingColumns=True
    )
    variants = SpellingVariants()
    expected = brute_force_groups(
        count_words(text for _, text in EDGE_CASE_DOCS + long_words)
    )
    assert_same_rows(variants.group(variants.occurrences(docs)), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert SpellingVariants().group(SpellingVariants().occurrences(no_docs)).isEmpty()


def test_spelling_variants_query_matches_brute_force(spark, small_dir):
    counts = count_words(doc["text"] for doc in read_table_rows(small_dir, "documents"))
    assert_same_rows(
        queries.spelling_variants(spark, small_dir), brute_force_groups(counts)
    )
