"""Named job steps for logging and error reporting."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """A step failed and later steps were skipped. Earlier output is persisted; rerun the job."""

    def __init__(self, step: str):
        super().__init__(f"step '{step}' failed; later steps did not run")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    log.info("step '%s' started", name)
    try:
        yield
    except Exception as error:
        log.error("step '%s' failed: %s", name, error)
        raise StepFailed(name) from error
    log.info("step '%s' finished", name)
