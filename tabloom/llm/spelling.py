"""Group the spelling variants in a corpus under their most frequent forms."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
)

from tabloom.llm.corpus import sanitize_text
from tabloom.llm.partenum import PartEnum
from tabloom.operators.joins import grid_join, join_lookup
from tabloom.workspace import materialize

# Basic Latin letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = "A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class SpellingVariants:
    """Spelling variant detection by edit distance and word frequency.

    A word is a maximal run of ``letters`` (a regex character class), with A-Z lowercased. The vocabulary holds words
    with at least ``min_length`` code points and ``min_count`` occurrences. A word is a variant of its most frequent
    neighbour at edit distance 1 if that neighbour is at least ``dominance`` times as frequent.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5
    letters: str = LATIN_LETTERS
    signatures: PartEnum = PartEnum()

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_length < 1:
            raise ValueError(
                "A form must be commoner than its variants, and a word must have a letter"
            )

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``word`` for each word occurrence of at least ``min_length`` code points.

        Null text yields no rows. Duplicate input rows are not deduplicated.
        """
        tokens = regexp_extract_all(
            sanitize_text(), lit(f"[{self.letters}]{{{self.min_length},}}"), 0
        )
        lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
        return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
            "word", lowercased
        )

    def vocabulary(self, occurrences: DataFrame) -> DataFrame:
        """Return each ``word`` that meets ``min_count`` and ``min_length``, with its occurrence count ``n``."""
        counts = occurrences.groupBy("word").agg(count("*").alias("n"))
        return counts.filter(
            (col("n") >= self.min_count) & (length("word") >= self.min_length)
        )

    def near_pairs(self, vocabulary: DataFrame) -> DataFrame:
        """Return the unique word pairs that differ by one code point insertion, deletion or substitution.

        Anagrams share one vector, so the signature join runs on distinct multisets and never pairs anagrams. It yields
        the letters to remove and add. Each candidate is verified by applying the edit at every matching position and
        looking up the result. A word of length ``L`` costs at most ``L`` squared, and only if another word has almost
        the same letters. The output columns are ``word``, ``n``, ``other`` and ``other_n``.
        """
        words = materialize(
            vocabulary.withColumn(
                "letters", expr("array_join(sort_array(split(word, '')), '')")
            )
        )
        edits = materialize(
            self.signatures.exchanges(words.select("letters").distinct())
        )
        candidates = (
            grid_join(words, edits, ["letters"])
            .selectExpr(
                "*",
                "explode_outer(sequence(1, length(word) - length(replace(word, removed)))) AS nth",
            )
            .selectExpr("*", "length(substring_index(word, removed, nth)) + 1 AS place")
            # Avoid duplicates: deleting either letter of a doubled pair gives the same word.
            .filter("added != '' OR substring(word, place + 1, 1) != removed")
            .selectExpr("word", "n", "overlay(word, added, place, 1) AS other")
        )
        return join_lookup(
            candidates,
            words.selectExpr("word AS other", "n AS other_n"),
            ["other"],
            "inner",
        )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return one row per vocabulary ``word`` with ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

        Ties between equally frequent neighbours go to the smallest in code point order. ``root`` is the end of the
        chain of forms, or the word itself if it has no form. Null words and other columns are ignored, and empty
        input gives empty output.
        """
        vocabulary = materialize(self.vocabulary(occurrences))
        neighbours = self.near_pairs(vocabulary).selectExpr(
            "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, form, form_n)"
        )
        # If any neighbour meets the dominance ratio, the most frequent one does, so the rest need not be compared.
        best_form_expr = f"min(if(form_n >= {self.dominance} * n, struct(-form_n AS rank, form), NULL)) AS choice"
        best_forms = (
            neighbours.unionByName(vocabulary, allowMissingColumns=True)
            .groupBy("word", "n")
            .agg(count("form").alias("n_near"), expr(best_form_expr))
        )
        words = materialize(
            best_forms.selectExpr(
                "word", "choice.form", "n", "n_near", "-choice.rank AS form_n"
            )
        )
        return join_lookup(words, self._roots(words), ["word"]).selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )

    def _roots(self, words: DataFrame) -> DataFrame:
        """Resolve each variant's root by pointer doubling.

        Each link multiplies the word count by at least ``dominance``, which bounds the chain length.
        """
        links = words.filter("form IS NOT NULL")
        max_count_ratio = links.selectExpr("max(form_n) / min(n)").first()[0] or 1
        links = links.selectExpr("word", "form AS root")
        for _ in range(int(math.log(max_count_ratio, self.dominance)).bit_length()):
            next_hops = join_lookup(links, links.toDF("root", "further"), ["root"])
            links = materialize(
                next_hops.selectExpr("word", "coalesce(further, root) AS root")
            )
        return links
