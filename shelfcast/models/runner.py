"""Run each series' fit tasks inside a Spark task, isolating model failures so that other fits continue."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

from shelfcast.columns import VALIDATION_WINDOW_COLS
from shelfcast.models.base import Estimator, Inputs, unpack_blocks

log = logging.getLogger(__name__)

# Fit task outcomes.
OK = "ok"
UNKNOWN_MODEL = "unknown_model"
NO_TRAINING_ROWS = "no_training_rows"
NO_VALIDATION_ROWS = "no_validation_rows"
FIT_FAILED = "failed"

NOT_FINITE = "the model predicted a value that is not finite"

# These indicate an executor problem, not a model failure. They propagate so that Spark retries the task.
EXECUTOR_ERRORS = (MemoryError, ImportError)

# Results can contain entire forests, so limit how many are returned to Spark per batch.
TASKS_PER_BATCH = 64

History = dict[str, np.ndarray]


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def try_fit(fit: Callable[[], dict[str, object]]) -> dict[str, object]:
    """Call ``fit`` and return its result or failure reason, along with the ``outcome``."""
    try:
        return fit() | {"outcome": OK}
    except EXECUTOR_ERRORS:
        raise
    except Exception as error:
        return {"outcome": FIT_FAILED, "reason": format_error(error)}


@dataclass(frozen=True)
class TaskRunner:
    """Runs fit tasks, each holding a 1-based index into ``estimators``. See ``fit_tasks`` for the options."""

    estimators: Sequence[Estimator]
    features: Sequence[str]
    keep_models: bool
    needs_validation: bool
    result_schema: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run each series' ``tasks`` on its ``rows``, producing one row per task with its result."""
        for batch in batches:
            histories = _iter_task_histories(batch)
            all_tasks = pa.RecordBatch.from_struct_array(batch["tasks"].flatten())
            for offset in range(0, all_tasks.num_rows, TASKS_PER_BATCH):
                tasks = all_tasks.slice(offset, TASKS_PER_BATCH)
                windows = zip(
                    *(
                        tasks[bound].cast(pa.int32()).to_pylist()
                        for bound in VALIDATION_WINDOW_COLS
                    )
                )
                results = [
                    self._run_task(next(histories), estimator_id, window)
                    for estimator_id, window in zip(
                        tasks["estimator"].to_pylist(), windows
                    )
                ]
                for i in (
                    i
                    for i, result in enumerate(results)
                    if result["outcome"] == FIT_FAILED
                ):
                    log.warning(
                        "The fit of %s failed: %s",
                        *tasks.slice(i, 1).to_pylist(),
                        results[i]["reason"],
                    )
                output = pa.RecordBatch.from_pylist(results, self.result_schema)
                yield pa.record_batch(
                    tasks.columns + output.columns,
                    tasks.column_names + output.column_names,
                )

    def _run_task(
        self, history: History, estimator_id: int | None, window: tuple[int, int]
    ) -> dict[str, object]:
        inputs = Inputs(
            history["epoch_day"], {name: history[name] for name in self.features}
        )
        start, end = inputs.days.searchsorted(window)
        train, val = slice(0, start), slice(start, end)

        result = {"n_train": int(start), "n_val": int(max(end - start, 0))}
        for period, days in (("train", inputs.days[train]), ("test", inputs.days[val])):
            if len(days):
                result |= {
                    f"{period}_start_dt": int(days[0]),
                    f"{period}_end_dt": int(days[-1]),
                }
        if estimator_id is None:
            return result | {"outcome": UNKNOWN_MODEL}
        if not result["n_train"]:
            return result | {"outcome": NO_TRAINING_ROWS}
        if not result["n_val"] and self.needs_validation:
            return result | {"outcome": NO_VALIDATION_ROWS}

        def fit_and_predict() -> dict[str, object]:
            model = self.estimators[estimator_id - 1].fit(
                inputs[train], history["y"][train]
            )
            yhat = model.predict(inputs[val]) if result["n_val"] else np.empty(0)
            if not np.isfinite(yhat).all():
                raise ValueError(NOT_FINITE)
            actuals = {
                name: history[name][val] for name in ("row_no", "epoch_day", "y")
            }
            return (
                actuals | {"yhat": yhat} | (model.stored() if self.keep_models else {})
            )

        return result | try_fit(fit_and_predict)


def _iter_task_histories(batch: pa.RecordBatch) -> Iterator[History]:
    """Yield each series' sorted history once per task. Sorting copies the data, so it is done lazily."""
    for history, n_tasks in zip(
        unpack_blocks(batch["rows"]), batch["tasks"].value_lengths().to_pylist()
    ):
        yield from repeat(_sort_by_date(history), n_tasks)


def _sort_by_date(history: History) -> History:
    order = np.lexsort([history["row_no"], history["epoch_day"]])
    return {name: values[order] for name, values in history.items()}
