from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

import pytest

from tabloom.session import map_concurrently
from tabloom.sources import appends, files, keyed
from tabloom.sources.appends import AppendTable, TableManifest, IdempotencyKey
from tabloom.sources.journal import Journal
from tabloom.sources.keyed import KeyedTable
from tests.support import column

COLUMNS = {"id": "bigint", "word": "string"}
SCHEMA = "id bigint, word string"


@dataclass(frozen=True)
class JournalState:
    entries: list[int] = field(default_factory=list)


def test_concurrent_journal_writers_lose_no_updates(spark, out):
    def append_entry(entry):
        Journal(spark, out, JournalState()).update(
            lambda state: JournalState([*state.entries, entry])
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_entry, range(24)))
    assert sorted(Journal(spark, out, JournalState()).read().entries) == list(range(24))


def test_journal_update_retries_with_latest_state_on_conflict(spark, out):
    def append_with_conflict(state):
        if not state.entries:
            Journal(spark, out, JournalState()).update(lambda _: JournalState([1]))
        return JournalState([*state.entries, 2])

    assert Journal(spark, out, JournalState()).update(
        append_with_conflict
    ) == JournalState([1, 2])


def test_concurrent_writers_store_all_rows_with_unique_ids(
    spark, frame, out, monkeypatch
):
    monkeypatch.setattr(appends, "FOLDERS_PER_TIER", 3)
    observed_counts = []

    def write_batches(writer):
        table = AppendTable(spark, out, COLUMNS)
        for batch_id in range(4):
            table.append_with_ids(
                frame("word string", [(f"{writer}{batch_id}",)] * 5),
                IdempotencyKey(writer, batch_id),
            )
            observed_counts.append(table.read().count())

    map_concurrently(spark, write_batches, "abcc")
    rows = AppendTable(spark, out, COLUMNS).read().collect()
    assert sorted(row.word for row in rows) == sorted(
        [f"{writer}{n}" for writer in "abc" for n in range(4)] * 5
    )
    assert len({row.id for row in rows}) == 60
    assert all(count % 5 == 0 for count in observed_counts)


def test_failed_load_is_not_visible_and_does_not_block_writers(spark, frame, out):
    table = AppendTable(spark, out, COLUMNS, required=["word"])
    with pytest.raises(Exception, match="Required column word is null"):
        table.append_with_ids(
            frame("word string", [("a",), (None,)]), IdempotencyKey("one", 0)
        )
    table.append_with_ids(frame("word string", [("b",)]), IdempotencyKey("other", 0))
    table.append_with_ids(frame("word string", [("c",)]), IdempotencyKey("one", 0))
    assert column(table.read(), "word") == ["b", "c"]


def test_serial_ids_do_not_collide_with_explicit_ids(spark, frame, out):
    table = AppendTable(spark, out, COLUMNS, first_id=10)
    table.append_keeping_ids(
        frame(SCHEMA, [(3, "own"), (12, "own"), (14, "own")]),
        IdempotencyKey("backlog", 0),
    )
    for _ in range(2):
        table.append_with_ids(frame("word string", [("new",)] * 2))
    assert column(table.read(), "id") == [3, 10, 11, 12, 14, 15, 16]
    with pytest.raises(ValueError, match="before any others"):
        table.append_keeping_ids(
            frame(SCHEMA, [(11, "late")]), IdempotencyKey("backlog", 1)
        )


def test_compaction_preserves_read_snapshots_and_idempotency(
    spark, frame, out, monkeypatch
):
    monkeypatch.setattr(appends, "FOLDERS_PER_TIER", 2)
    table = AppendTable(spark, out, COLUMNS)
    table.append(frame(SCHEMA, [(0, "first")]), IdempotencyKey("feed", 0))
    snapshot_df = table.read()
    with monkeypatch.context() as patch:
        patch.setattr(
            files, "matching", lambda *_: pytest.fail("A delivery listed a folder")
        )
        for batch_id in (1, 2, 3):
            table.append(
                frame(SCHEMA, [(batch_id, "first")]), IdempotencyKey("feed", batch_id)
            )
        replays = [
            table.append(
                frame(SCHEMA, [(9, "again")]), IdempotencyKey("feed", batch_id)
            )
            for batch_id in (1, 3)
        ]
    assert [column(replay, "id") for replay in replays] == [[], [3]]
    assert (column(snapshot_df, "id"), column(table.read(), "id")) == (
        [0],
        [0, 1, 2, 3],
    )
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (1, 5)


def test_manifest_stays_small_over_thousands_of_batches():
    manifest, max_folders, rewritten_bytes = TableManifest(1), 0, 0
    for batch_id in range(4_000):
        manifest = manifest.claim().commit(
            manifest.next_folder, 1_000, IdempotencyKey("feed", batch_id)
        )
        while parts := manifest.due_for_compaction():
            size = sum(part[2] for part in parts)
            manifest, rewritten_bytes = (
                manifest.claim().compact(parts, manifest.next_folder, size),
                rewritten_bytes + size,
            )
        max_folders = max(max_folders, len(manifest.folders))
    assert sum(part[2] for part in manifest.small) == 4_000_000 and manifest.holds(
        IdempotencyKey("feed", 3_999)
    )
    assert (
        max_folders < 4 * appends.FOLDERS_PER_TIER and rewritten_bytes <= 3 * 4_000_000
    )


def test_large_loads_are_never_compacted():
    manifest = TableManifest(1)
    for folder in range(20):
        manifest = manifest.commit(folder, appends.SEAL_THRESHOLD_BYTES)
    assert manifest.folders == list(range(20)) and not manifest.due_for_compaction()


def test_keyed_table_upserts_and_lookups_access_one_bucket_per_key(
    spark, frame, out, monkeypatch
):
    monkeypatch.setattr(keyed, "PIECES_PER_TIER", 2)
    table = KeyedTable(spark, out, COLUMNS, ["id"], buckets=4)
    initial_values = {**dict.fromkeys(range(40), "old"), None: "x"}
    table.merge(frame(SCHEMA, initial_values.items()), 0)
    initial_files = set(table.read().inputFiles())
    for batch_id, word in ((1, "a"), (2, "b"), (2, "replayed"), (3, "c"), (4, "d")):
        table.merge(frame(SCHEMA, [(7, word)]), batch_id)
        assert column(table.get(7), "word") == [word.replace("replayed", "b")]

    reopened = KeyedTable(spark, out, COLUMNS, ["id"], buckets=99)
    assert (
        dict(reopened.read().collect()) == initial_values | {7: "d"}
        and reopened.read().count() == 41
    )
    assert len(initial_files & set(reopened.read().inputFiles())) == 3
    lookup_files = reopened.get(7).inputFiles()
    assert (
        len(lookup_files) == 2
        and len({Path(path).parent.name for path in lookup_files}) == 1
    )
    assert reopened.get(None).first().word == "x" and reopened.get(41).isEmpty()
