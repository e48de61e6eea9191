"""Score a stream using the model version that is in production when each micro-batch arrives."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tabloom.sources.journal import Journal
from tabloom.streaming.runner import run_stream

Version = int | str | None


class Scorer(Protocol):
    """A versioned model whose earlier versions can still be loaded."""

    def current_version(self) -> Version: ...

    def score(self, requests: DataFrame, version: Version) -> DataFrame: ...


@dataclass(frozen=True)
class VersionPin:
    """The model version pinned to a micro-batch. Spark only replays the last batch, so only its pin is kept."""

    delivery: int = -1
    version: Version = None


def score_stream(
    requests: DataFrame,
    scorer: Scorer,
    state_dir: str,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Score each available micro-batch and pass the predictions and batch ID to ``write_batch``.

    The batch's model version is persisted before scoring. A model promotion therefore takes effect from the next
    batch, and a replayed batch produces the same predictions even if it was already partially or fully written.
    """
    pins = Journal(requests.sparkSession, f"{state_dir}/pins", VersionPin())

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        pin = pins.update(
            lambda pin: (
                pin
                if pin.delivery == batch_id
                else VersionPin(batch_id, scorer.current_version())
            )
        )
        write_batch(scorer.score(batch_df, pin.version), batch_id)

    run_stream(requests, f"{state_dir}/checkpoint", score_batch)
