"""Run pipeline stages in order, tracking completion so that an interrupted run can resume."""

import hashlib
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from tallygrid.sources import files
from tallygrid.sources.tables import TableFolder

log = logging.getLogger(__name__)

PROGRESS_DIR = "_progress"


@dataclass(frozen=True)
class Stage:
    """A pipeline step that writes ``tables``, and possibly others, to the subfolder ``name``."""

    name: str
    tables: Collection[str]
    publish: Callable[[TableFolder], object]


def run_stages(
    stages: Sequence[Stage],
    output: TableFolder,
    settings: object,
    stop_after: str | None = None,
    resume: bool = True,
) -> list[str]:
    """Run the pending stages and return their names.

    Each attempt writes a marker file under ``_progress`` for every stage it completes. A stage is
    skipped only if the latest attempt completed it and all earlier stages with the same
    ``settings``, and its tables are still complete. Once a run has completed every stage, the next
    run starts from the beginning, since the inputs may have changed.

    Args:
        settings: Values that determine the output, such as paths and rules; compared by ``repr``.
        stop_after: The last stage to run in this attempt.
        resume: If false, start from the beginning even if the previous run is incomplete.
    """
    stage_names = [stage.name for stage in stages]
    if stop_after not in (None, *stage_names):
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(stage_names)}"
        )
    spark = output.spark
    progress_dir = output.path_of(PROGRESS_DIR)
    fingerprint = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
    attempts = files.list_names(spark, progress_dir)

    completed: list[str] = []
    if resume and attempts and attempts[-1].endswith(fingerprint):
        markers = files.list_names(spark, f"{progress_dir}/{attempts[-1]}")
        if stage_names[-1] not in markers:
            completed = _get_completed_stages(stages, markers, output)

    # Record the new attempt first, so the old markers are superseded before any table is modified.
    attempt_dir = f"{progress_dir}/{len(attempts) + 1:06d}-{fingerprint}"
    for marker in [*completed, "started"]:
        files.touch(spark, f"{attempt_dir}/{marker}")

    pending = stages[
        len(completed) : stage_names.index(stop_after or stage_names[-1]) + 1
    ]
    for stage in pending:
        log.info("running stage %s into %s", stage.name, output.path_of(stage.name))
        stage.publish(output.subfolder(stage.name))
        files.touch(spark, f"{attempt_dir}/{stage.name}")
    return [stage.name for stage in pending]


def _get_completed_stages(
    stages: Sequence[Stage], markers: list[str], output: TableFolder
) -> list[str]:
    completed = []
    for stage in stages:
        folder = output.subfolder(stage.name)
        if stage.name not in markers or not all(
            table in folder for table in stage.tables
        ):
            break
        completed.append(stage.name)
    return completed
