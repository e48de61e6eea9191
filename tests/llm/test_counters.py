from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tabloom.llm.counters import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    SENDERS_PER_COUNTER,
    ShuffleCounter,
)
from tabloom.llm.tasks import prepare_workers


@pytest.mark.parametrize("max_fan_out, levels", [(100, 1), (5, 2), (3, 3)])
def test_totals_match_reference_counts_at_any_depth(spark, max_fan_out, levels):
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(2**64, size=2_000, dtype=np.uint64)
    shared_hashes = np.array([0, 2**64 - 1], np.uint64)
    sender_hashes = [
        np.unique(np.append(rng.choice(hash_pool, 8 * sender), shared_hashes))
        for sender in range(41)
    ]
    sender_counts = [rng.integers(1, 9, len(hashes)) for hashes in sender_hashes]
    expected = sum(
        (
            Counter(dict(zip(hashes.tolist(), counts.tolist())))
            for hashes, counts in zip(sender_hashes, sender_counts)
        ),
        Counter(),
    )

    prepare_workers(spark)
    counter = ShuffleCounter.for_senders(len(sender_hashes), max_fan_out)
    requests = [
        counter.ask(sender, *payload)
        for sender, payload in enumerate(zip(sender_hashes, sender_counts))
    ]
    responses = counter.answer(
        spark.createDataFrame(pa.concat_tables(requests), REQUEST_SCHEMA)
    ).toArrow()

    assert counter.levels == levels and max(map(len, requests)) <= max_fan_out
    for sender, hashes in enumerate(sender_hashes):
        totals = counter.totals(responses.filter(pc.field("sender") == sender))
        assert totals.tolist() == [
            expected[hash_value] for hash_value in hashes.tolist()
        ]


@pytest.mark.parametrize("senders", [1, 2, 3, 10_000, 16_385, 35_000_000])
def test_fan_out_and_fan_in_are_bounded(senders):
    counter = ShuffleCounter.for_senders(senders)
    assert counter.fan_out <= MAX_FAN_OUT and counter.levels <= 2
    assert SENDERS_PER_COUNTER * counter.fan_out**counter.levels >= senders


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        ShuffleCounter.for_senders(10, 1)
