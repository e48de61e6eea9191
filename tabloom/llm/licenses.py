"""License detection by canonical digest, implemented entirely in Spark SQL.

Texts that differ only in case, spacing, punctuation, list markers, copyright lines or equivalent spellings have the
same canonical form. Its digest is hash-joined to the digests of known licenses, so matching is exact: changing a
single word, such as adding "not", prevents a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    log2,
    lower,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tabloom.functions.sql import literals
from tabloom.llm.corpus import sanitize_text
from tabloom.operators.joins import join_lookup
from tabloom.workspace import materialize

# These patterns expect lowercase input. A wrapped line of license terms may also begin with the word "copyright".
_LINE_PREFIX = r"(?m)^[^\p{L}\p{N}©\n]*+"
_COPYRIGHT = (
    r"(?:copyright(?!\W*+(?:notice|holder|owner|law|interest|licen[cs]e|statement|and|or)s?\b)\b|©|c\) *+\d{4})"
    r".*?(?:\. ++(?=(?:this \w+ is )?(?:licen[cs]ed|released|distributed) under|spdx)|$)"
    r"(?:\n\W*+all rights reserved\W*?$)?"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)][ \t]"

# Maps variant spellings to their canonical form. Applied after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# One-line notices have the form "<subject> <verb> under <license name>".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed")
_UNVERSIONED_NAMES = {
    "MIT": "MIT",
    "ISC": "ISC",
    "BSD-2-Clause": "BSD 2-Clause",
    "BSD-3-Clause": "BSD 3-Clause",
}
_VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("2.0",)),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("2.0",)),
}
_CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_TAG_SUFFIXES = ("", "-only", "-or-later")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_PREFIX_CHARS = 16


def load_bundled_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license, text)`` rows for the bundled licenses and standard headers, with and without their titles
    and appendices, plus one-line notices and SPDX tags. Licenses are named by their SPDX identifiers.
    """
    bundled_files = files(__package__).joinpath("license_texts").iterdir()
    titled_texts = [
        (
            file.name.removesuffix(".txt").removesuffix(".entire"),
            file.read_text(encoding="utf-8").lstrip(),
        )
        for file in bundled_files
    ]
    split_texts = [
        (name, *text.partition(_END_OF_TERMS)) for name, text in titled_texts
    ]
    titled_texts += [
        (name, terms + ending)
        for name, terms, marker, _ in split_texts
        if marker
        for ending in ("", marker)
    ]
    texts = [
        *titled_texts,
        *((name, text.partition("\n")[2]) for name, text in titled_texts),
    ]
    prefixes = literals(
        f"{subject} {verb} under " for subject, verb in product(_SUBJECTS, _VERBS)
    )

    def to_dataframe(rows: list[tuple[str, str]]) -> DataFrame:
        return spark.sql(
            f"VALUES {', '.join(f'({literals(row)})' for row in rows)}"
        ).toDF("license", "text")

    notices = to_dataframe(list(_iter_license_aliases())).selectExpr(
        "license", f"explode(transform(array({prefixes}), o -> o || text))"
    )
    identifiers = sorted({name for name, _ in (*texts, *_iter_license_aliases())})
    tags = [
        (name, f"SPDX-License-Identifier: {name}{suffix}")
        for name, suffix in product(identifiers, _TAG_SUFFIXES)
    ]
    return to_dataframe(
        [*texts, *tags, (ALL_RIGHTS_RESERVED, "All rights reserved.")]
    ).union(notices)


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(license, text)`` rows from a folder of ``<license>.txt`` files, such as the SPDX license list."""
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
        .select(name, "value")
        .toDF("license", "text")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each full text and its lines, paragraphs and multi-paragraph spans against ``(license, text)`` rows.

    Returns one row per input row with ``doc_id``, ``canonical_sha256``, ``text_license`` (the full-text match, or null)
    and ``licenses`` (all matches, sorted). Other columns are ignored. Null texts are treated as empty and never match;
    null ids and duplicate rows are preserved. If licenses share a canonical form, the name that sorts first is used.
    Empty input produces empty output, and runtime is roughly linear in text length.
    """
    licenses = (
        load_bundled_licenses(docs.sparkSession) if licenses is None else licenses
    )
    known_licenses = materialize(
        licenses.select(
            "license", _canonicalize_lines(sanitize_text()).alias("lines")
        ).filter(col("license").isNotNull() & col("lines").rlike(r"[^\n]"))
    )
    lines = col("lines")
    license_digests = known_licenses.groupBy(_digest(lines).alias("digest")).agg(
        F.min("license").alias("license")
    )
    paragraphs = F.filter(
        "paragraphs", lambda paragraph: paragraph.contains("\n") & (paragraph != lines)
    )
    spans = _runs(col("paragraphs"), col("outline"), _lengths_by_prefix(known_licenses))
    candidates = concat(
        array(lines), paragraphs, spans, array_remove(split(lines, "\n"), "")
    )
    candidate_digests = (
        docs.select(
            "doc_id",
            xxhash64(sanitize_text()).alias("version"),
            _canonicalize_lines(sanitize_text()).alias("lines"),
        )
        .withColumn("paragraphs", _split_paragraphs(lines))
        .withColumn("outline", _paragraph_signatures(col("paragraphs")))
        .select("doc_id", "version", posexplode(candidates))
        .select(
            "doc_id",
            "version",
            (col("pos") == 0).alias("entire"),
            _digest(col("col")).alias("digest"),
        )
    )
    return (
        join_lookup(candidate_digests, license_digests, ["digest"])
        .filter("entire OR license IS NOT NULL")
        .groupBy("doc_id", "version")
        .agg(
            expr("max(digest) FILTER (WHERE entire)").alias("canonical_sha256"),
            expr("max(license) FILTER (WHERE entire)").alias("text_license"),
            array_sort(collect_set("license")).alias("licenses"),
            count_if("entire").alias("repeats"),
        )
        .withColumn("repeats", explode(sequence(lit(1), "repeats")))
        .drop("version", "repeats")
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and newlines, removing copyright lines and list markers."""
    text = replace(lower(text), lit("\r\n"), lit("\n"))
    text = regexp_replace(text, f"{_LINE_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})", "")
    text = replace(replace(text, lit("&"), lit("and")), lit(" "))
    return regexp_replace(text, r"[^a-z\n\p{L}\p{N}]++", "")


def _to_canonical_text(lines: Column) -> Column:
    text = replace(lines, lit("\n"))
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(standard))
    return text


def _digest(lines: Column) -> Column:
    return sha2(_to_canonical_text(lines), 256)


def _split_paragraphs(lines: Column) -> Column:
    return array_remove(split(lines, r"\n\n+"), "")


def _paragraph_signatures(paragraphs: Column) -> Column:
    """Return the prefix and length of each paragraph's canonical form."""
    return transform(
        transform(paragraphs, _to_canonical_text),
        lambda text: struct(
            substring(text, 1, _PREFIX_CHARS).alias("opening"),
            F.length(text).alias("chars"),
        ),
    )


def _lengths_by_prefix(known_licenses: DataFrame) -> dict[str, set[int]]:
    """Group canonical license lengths by prefix, truncating all prefixes to the length of the shortest."""
    signatures = [
        row[0]
        for row in known_licenses.select(
            _paragraph_signatures(_split_paragraphs(col("lines")))
        ).collect()
    ]
    prefix_length_pairs = [
        ("".join(part.opening for part in parts), sum(part.chars for part in parts))
        for parts in signatures
    ]
    prefix_len = min([_PREFIX_CHARS, *(length for _, length in prefix_length_pairs)])
    lengths = {}
    for prefix, length in prefix_length_pairs:
        lengths.setdefault(prefix[:prefix_len], set()).add(length)
    return lengths


def _runs(
    paragraphs: Column, signatures: Column, lengths: dict[str, set[int]]
) -> Column:
    """Return multi-paragraph spans with the same prefix and length as a known license. No other span can match."""
    if not lengths:
        return array()
    prefix_len = len(next(iter(lengths)))
    entries = (
        f"{literals([prefix])}, array({', '.join(map(str, char_counts))})"
        for prefix, char_counts in lengths.items()
    )
    length_lookup = expr(f"map({', '.join(entries)})")

    def get_candidate_lengths(signature: Column, start: Column) -> Column:
        # Paragraphs are non-empty, so a prefix spans at most prefix_len paragraphs.
        next_prefixes = transform(
            sequence(start, start + prefix_len - 1),
            lambda index: get(signatures, index)["opening"],
        )
        prefix = when(signature["chars"] >= prefix_len, signature["opening"]).otherwise(
            array_join(next_prefixes, "")
        )
        return try_element_at(length_lookup, substring(prefix, 1, prefix_len))

    def find_spans(offsets: Column) -> Column:
        def find_spans_at(candidate_lengths: Column, start: Column) -> Column:
            def extract_span(length: Column) -> Column:
                end = _binary_search_floor(offsets, get(offsets, start) + length)
                is_candidate = (end > start + 1) & (
                    get(offsets, end) - get(offsets, start) == length
                )
                return when(
                    is_candidate,
                    array_join(F.slice(paragraphs, start + 1, end - start), ""),
                )

            return array_compact(transform(candidate_lengths, extract_span))

        return flatten(
            array_compact(
                transform(transform(signatures, get_candidate_lengths), find_spans_at)
            )
        )

    return transform(
        array(_prefix_sums(array_prepend(signatures["chars"], 0))), find_spans
    )[0]


def _strides(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the array's length."""
    return transform(
        sequence(lit(0), log2(size(values)).cast("int")),
        lambda bit: F.pow(2, bit).cast("int"),
    )


def _prefix_sums(values: Column) -> Column:
    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(_strides(values), values, add_shifted)


def _binary_search_floor(sorted_values: Column, value: Column) -> Column:
    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_values, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(reverse(_strides(sorted_values)), lit(0), advance)


def _iter_license_aliases() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, alias)`` pairs for the license names used in notices."""
    for identifier, name in _UNVERSIONED_NAMES.items():
        yield from ((identifier, alias) for alias in (name, f"the {name} License"))
    for family, (name, versions) in _VERSIONED_NAMES.items():
        for version in versions:
            version_numbers = dict.fromkeys((version, version.removesuffix(".0")))
            for title, version_prefix, number in product(
                (family, f"the {name}"), ("", "v", "version"), version_numbers
            ):
                yield f"{family}-{version}", f"{title} {version_prefix} {number}"
    cc_identifiers = [
        f"CC-{terms}-{version}"
        for terms, version in product(_CREATIVE_COMMONS_TERMS, ("3.0", "4.0"))
    ]
    for identifier in ("CC0-1.0", *cc_identifiers):
        yield from (
            (identifier, alias) for alias in (identifier, f"the {identifier} License")
        )
