"""Run tracking: a status file records which run is writing an output folder, its progress and its completion."""

from __future__ import annotations

import json
import threading
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from cardpulse.sources import filesystem

STATUS_FILE = "status.json"
HISTORY_FOLDER = "history"
RUNNING = "running"
COMPLETE = "complete"


def read_status(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return ``status``, ``run``, ``steps`` and ``figures``, or an empty dict if the file is missing or truncated."""
    return filesystem.read_json(spark, filesystem.join_path(folder, STATUS_FILE))


class RunJournal:
    """Records the completed steps of a run. ``run`` describes its inputs and arguments.

    If the folder contains an incomplete attempt of the same run, that attempt's completed steps carry over.
    A different run, or a rerun of a completed one, starts from scratch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._lock = threading.Lock()
        prev_state = read_status(spark, folder)
        can_resume = prev_state.get("status") == RUNNING and prev_state.get(
            "run"
        ) == dict(run)
        self._state = (
            prev_state
            if can_resume
            else {"status": RUNNING, "run": dict(run), "steps": [], "figures": {}}
        )

    def _save(self, relative_path: str = STATUS_FILE) -> None:
        filesystem.write_text(
            self._spark,
            filesystem.join_path(self._folder, relative_path),
            json.dumps(self._state, indent=2),
        )

    def is_done(self, step: str) -> bool:
        """Return whether the step was completed in this attempt or a previous one."""
        return step in self._state["steps"]

    def begin(self) -> None:
        """Mark the run as in progress. Call this before modifying the output folder."""
        self._save()

    def finish(self, step: str, metrics: Mapping[str, Any] | None = None) -> None:
        """Record a completed step and its metrics. Safe to call from multiple threads."""
        with self._lock:
            self._state["steps"].append(step)
            self._state["figures"].update(metrics or {})
            self._save()

    def complete(self, label: str) -> None:
        """Mark the run as complete and archive its record in the history folder under ``label``."""
        self._state["status"] = COMPLETE
        self._save(filesystem.join_path(HISTORY_FOLDER, f"{label}.json"))
        self._save()
