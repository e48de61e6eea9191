import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tabloom.llm.corpus import SCHEMAS, get_tokenizer_path
from tabloom.llm.packing import END_OF_DOCUMENT, assemble_sequences
from tabloom.llm.queries import WORD_TOKENIZER
from tests.llm.samples import DOCS_SCHEMA, replace_random_words, junk, prose
from tests.support import column, collect_rows


def write_input_tables(frame, input_dir, texts, labels=()):
    docs = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    frame(SCHEMAS["documents"], docs).write.parquet(f"{input_dir}/documents.parquet")
    frame(SCHEMAS["labels"], labels).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, frame, tmp_path, out):
    clean = [prose(n) for n in range(200)]
    # Add a synthetic birth date, and gibberish with the statistics of prose but none of its vocabulary.
    clean[7] += " Born on May 1, 1990."
    gibberish = [
        prose(n).translate(str.maketrans("aeiou", "wxyzj")) for n in range(200, 240)
    ]
    texts = [
        *clean,
        *gibberish,
        clean[0],
        replace_random_words(clean[1], 1, 0),
        *map(junk, range(8)),
        None,
    ]
    labels = [(n, int(n < 200), 0) for n in range(0, 240, 2)]
    packed = corpus_pipeline.run(
        spark, write_input_tables(frame, tmp_path, texts, labels), out
    )

    filtered, selected, deduped, masked = (
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert column(filtered, "doc_id", "doc_id") == list(range(242))
    assert column(selected, "doc_id", "doc_id") == [*range(200), 240, 241]
    assert column(deduped, "text", "doc_id") == clean
    assert masked.dtypes == frame(SCHEMAS["documents"], []).dtypes
    assert [
        row["doc_id"]
        for row in collect_rows(masked)
        if row["text"] != clean[row["doc_id"]]
    ] == [7]
    assert all(row["n_chars"] == len(row["text"]) for row in collect_rows(masked))
    assert column(packed, "doc_id", "doc_id") == list(range(200))


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, frame, odd_docs, tmp_path
):
    base_dir, docs = write_input_tables(frame, tmp_path, []), odd_docs
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes and {
            row["kept"] for row in collect_rows(docs)
        } == {"extra"}
        stage(spark, docs, base_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    assert sorted(
        row["doc_id"] or 0 for row in collect_rows(docs) if row["piece"] == 0
    ) == [0, 5, 20, 21, 21]


def test_packing_stage_output_contains_all_tokens(spark, frame, out):
    texts = [prose(n) for n in range(30)]
    corpus_pipeline.pack_sequences(
        spark, frame(DOCS_SCHEMA, enumerate(texts)), ""
    ).write.parquet(out)
    packed = spark.read.parquet(out)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    tokens = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for text in texts
    ]
    sequences = collect_rows(assemble_sequences(packed))
    assert sorted(n for row in sequences for n in row["doc_ids"]) == list(range(30))
    for row in sequences:
        assert np.frombuffer(row["ids"], "<u4").tolist() == [
            token for n in row["doc_ids"] for token in tokens[n]
        ]
    assert all(
        zlib.crc32(row["ids"]) == row["ids_crc32"] for row in collect_rows(packed)
    )


def test_sequences_exclude_secrets_and_preserve_card_pseudonyms(spark, frame):
    # Synthetic credentials and card number.
    secrets = ["correct.horse-battery", "AKIA" + "EXAMPLE7" * 2, "0123456789abcdef" * 2]
    card = "4111111111111111"
    texts = [
        "Password: '{}' or {}, id {}; card {}".format(*secrets, card),
        card,
        "token: short, 2024",
    ]
    masked_docs = corpus_pipeline.replace_personal_data(
        spark, frame(DOCS_SCHEMA, enumerate(texts)), ""
    )
    masked, pseudonym, unchanged = column(masked_docs, "text", "doc_id")
    assert (masked, unchanged) == (
        f"Password: '[secret]' or [secret], id [secret]; card {pseudonym}",
        texts[2],
    )
    (sequence,) = collect_rows(
        assemble_sequences(corpus_pipeline.pack_sequences(spark, masked_docs, ""))
    )
    decoded = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)).decode(
        np.frombuffer(sequence["ids"], "<u4").tolist()
    )
    normalized = decoded.replace("</w>", "").replace(" ", "")
    assert pseudonym in normalized and not any(
        secret.lower() in normalized for secret in (*secrets, card)
    )


def test_empty_input_returns_no_sequences(spark, frame, tmp_path):
    assert not collect_rows(
        corpus_pipeline.run(spark, write_input_tables(frame, tmp_path, []))
    )
