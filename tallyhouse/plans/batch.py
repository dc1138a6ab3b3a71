"""Run load steps as a logged batch that can resume after a failure."""

import logging
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import utc_now
from tallyhouse.parallel import PARALLELISM, run_in_parallel
from tallyhouse.sources.journal import JsonLinesLog
from tallyhouse.sources.schemas import (
    DOUBLE,
    INT,
    LAYER_SCHEMAS,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    build_schema,
)
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED = "loaded"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"
_LOAD_LOG_PATH = "audit/load_log"

# One row per step per attempt, plus a summary row per attempt with a null step_no. Times are UTC.
LOAD_LOG_SCHEMA = build_schema(
    batch_id=STRING,
    load_time=TIMESTAMP_NTZ,
    attempt=INT,
    step_no=INT,
    layer=STRING,
    table_name=STRING,
    status=STRING,
    row_count=LONG,
    started_at=TIMESTAMP_NTZ,
    finished_at=TIMESTAMP_NTZ,
    seconds=DOUBLE,
    error_message=STRING,
)


class BatchFailed(RuntimeError):
    """Raised when a batch fails. Rerun the job with the same `batch_id` to resume it."""

    def __init__(self, batch_id: str, location: str):
        super().__init__(f"batch {batch_id} failed {location}")
        self.batch_id = batch_id


class _StepAborted(Exception):
    """Raised to prevent a step from committing after an earlier step has failed."""


@dataclass(frozen=True)
class Step:
    """An idempotent unit of work. `run` returns the number of rows written, if applicable.

    A step must commit only through `Batch.replace` or after calling `Batch.await_turn`.
    Steps that are not `durable` rerun on restart, as their effects may be session-scoped.
    """

    layer: str
    name: str
    run: Callable[[], int | None]
    durable: bool = True


class Batch:
    """A single attempt at running a batch. Create instances with `open_batch`."""

    def __init__(self, warehouse: Warehouse, batch_id: str, parallelism: int):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_id):
            raise ValueError(
                f"a batch id must be usable as a folder name, unlike {batch_id!r}"
            )
        self.warehouse = warehouse
        self.batch_id = batch_id
        self.parallelism = parallelism
        self._journal = JsonLinesLog(
            warehouse.spark,
            warehouse.folder / f"{_LOAD_LOG_PATH}/{batch_id}",
            LOAD_LOG_SCHEMA,
        )
        self._step_numbers = count(1)
        self._running = threading.local()

        previous_entries = self._journal.read().collect()
        self.attempt = max((entry.attempt for entry in previous_entries), default=0) + 1
        self.load_time = (
            previous_entries[0].load_time if previous_entries else utc_now()
        )
        self._finished = {
            (entry.layer, entry.table_name): entry.row_count
            for entry in previous_entries
            if entry.status == LOADED
        }

    def run(
        self, steps: Sequence[Step], keep_going: bool = False
    ) -> dict[str, int | None]:
        """Run independent steps and return the row counts of those that complete.

        Steps run concurrently but commit in order. After a failure, no later step commits and
        `BatchFailed` is raised. With `keep_going`, the failure is only logged.
        """
        step_numbers = [next(self._step_numbers) for _ in steps]
        success_futures = [Future() for _ in steps]
        row_counts: dict[str, int | None] = {}
        errors: dict[int, Exception] = {}

        def run_step(index: int) -> None:
            step = steps[index]
            log_fields = {
                "step_no": step_numbers[index],
                "layer": step.layer,
                "table_name": step.name,
            }
            self._running.earlier = [] if keep_going else success_futures[:index]
            succeeded = False
            try:
                with self.logged(**log_fields) as entry:
                    self._perform(step, entry)
                row_counts[step.name], succeeded = entry["row_count"], True
            except Exception as error:
                errors[index] = error
            finally:
                success_futures[index].set_result(succeeded)

        run_in_parallel(
            self.warehouse.spark, run_step, range(len(steps)), self.parallelism
        )
        if errors and not keep_going:
            step = steps[min(errors)]
            error = errors[min(errors)]
            raise BatchFailed(self.batch_id, f"at {step.layer}.{step.name}") from error
        return row_counts

    def has_loaded(self, layer: str, name: str) -> bool:
        """Return whether a previous attempt at this batch completed the step."""
        return (layer, name) in self._finished

    def await_turn(self) -> None:
        """Wait for the preceding steps and abort if any failed. Call from within a step."""
        if not all(future.result() for future in self._running.earlier):
            raise _StepAborted

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Stage a table overwrite now and commit it once the preceding steps succeed.

        Call from within a step.
        """

        def pre_commit(staged_df: DataFrame) -> None:
            if verify:
                verify(staged_df)
            self.await_turn()

        return self.warehouse.replace(layer, name, df, pre_commit)

    @contextmanager
    def logged(self, **log_fields: object) -> Iterator[dict]:
        """Time a block and append its log entry. The block may update the yielded entry."""
        entry = dict(log_fields, batch_id=self.batch_id, load_time=self.load_time)
        entry.update(attempt=self.attempt, status=LOADED, started_at=utc_now())
        start_time = time.monotonic()
        try:
            yield entry
        except BaseException as error:
            entry.update(
                status=FAILED, error_message=f"{type(error).__name__}: {error}"
            )
            raise
        finally:
            entry.update(
                finished_at=utc_now(), seconds=round(time.monotonic() - start_time, 3)
            )
            self._journal.append(entry)
            name = (
                "{layer}.{table_name}".format(**log_fields)
                if log_fields
                else f"batch {self.batch_id}"
            )
            logger.info("%s %s after %.1f s", name, entry["status"], entry["seconds"])

    def _perform(self, step: Step, entry: dict) -> None:
        if step.durable and self.has_loaded(step.layer, step.name):
            entry.update(status=KEPT, row_count=self._finished[step.layer, step.name])
            return
        preceding_futures = self._running.earlier
        try:
            if any(
                future.done() and not future.result() for future in preceding_futures
            ):
                raise _StepAborted
            entry.update(row_count=step.run())
        except Exception:
            entry.update(row_count=self._rows_left_in(step))
            if all(future.result() for future in preceding_futures):
                raise
            entry.update(status=SKIPPED)

    def _rows_left_in(self, step: Step) -> int | None:
        """Return the current row count of a failed or skipped step's table, or None if unknown."""
        if step.name not in LAYER_SCHEMAS.get(step.layer, {}):
            return None
        try:
            return self.warehouse.read(step.layer, step.name).count()
        except Exception:
            logger.warning(
                "could not count %s.%s", step.layer, step.name, exc_info=True
            )
            return None


@contextmanager
def open_batch(
    warehouse: Warehouse, batch_id: str | None = None, parallelism: int = PARALLELISM
) -> Iterator[Batch]:
    """Start a new batch, or resume `batch_id`, and log the outcome of the attempt.

    A resumed batch retains its load time and completed steps, so it requires the same input and
    options. Start a new batch if those change. Up to `parallelism` steps run concurrently.
    """
    batch = Batch(warehouse, batch_id or uuid.uuid4().hex, parallelism)
    try:
        with batch.logged():
            yield batch
    except BatchFailed:
        raise
    except Exception as error:
        raise BatchFailed(batch.batch_id, "between steps") from error


def load_log(warehouse: Warehouse) -> DataFrame:
    """Read the status, duration, row count and error of every step and batch in the warehouse."""
    return JsonLinesLog(
        warehouse.spark, warehouse.folder / _LOAD_LOG_PATH, LOAD_LOG_SCHEMA
    ).read()
