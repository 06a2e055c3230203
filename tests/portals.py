"""A portal that serves a list, and can fail or change on request."""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakePortal:
    """Serves ``records``, or to tasks ``later_records``. Opening and closing are noted in the ``log`` file."""

    records: Sequence[str]
    later_records: Sequence[str] | None = None
    failing_offset: int | None = None
    failing_attempts: float = math.inf
    log: str | None = None

    def connect(self, token: str | None, timeout: float) -> Self:
        self._note("open")
        return self

    def get(self, dataset_id: str, limit: int, offset: int) -> str:
        if (
            offset == self.failing_offset
            and TaskContext.get().attemptNumber() < self.failing_attempts
        ):
            raise TimeoutError("request failed")
        records = (
            self.later_records
            if self.later_records and TaskContext.get()
            else self.records
        )
        return f"[{', '.join(records[offset : offset + limit])}]"

    def close(self) -> None:
        self._note("close")

    def _note(self, event: str) -> None:
        if self.log:
            with open(self.log, "a") as log:
                print(event, file=log)
