import pytest

from tabloom.sources import files
from tests.support import collect_rows


@pytest.fixture
def with_stops(monkeypatch):
    """Run a job to completion, interrupting and restarting it once before each stage's completion marker is written."""
    original_write_document = files.write_document
    interrupted_paths = set()

    def interrupt_before_marker(session, path, content):
        if "/finished/" in path and path not in interrupted_paths:
            interrupted_paths.add(path)
            raise InterruptedError
        original_write_document(session, path, content)

    def run_with_interruptions(job, stages):
        with monkeypatch.context() as patch:
            patch.setattr(files, "write_document", interrupt_before_marker)
            for _ in range(stages):
                with pytest.raises(InterruptedError):
                    job()
            return collect_rows(job())

    return run_with_interruptions
