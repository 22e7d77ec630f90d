"""Helpers for operators that run Python inside Spark tasks."""

from __future__ import annotations

import ctypes
import functools
import os
import sys
import tempfile
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

_SHIPPED = "_basketry_package_shipped"

TEXT_BUDGET = 1_000_000

_kept: dict[Hashable, Any] = {}


def _release() -> None:
    """Forget what is kept and hand the memory back to the system."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def kept_tool(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` builds, kept in this Python worker until another tool is needed or the task ends."""
    if key not in _kept:
        _release()
        _kept[key] = make()
    return _kept[key]


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` over Arrow batches, with what it kept released at its end.

    Workers outlive a stage; words that they remembered would take memory from
    the stages after it.
    """
    @functools.wraps(task)
    def run(frames: Iterator) -> Iterator:
        yield from task(frames)
        _release()

    return run


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per Spark application.

    Tasks import the operators' helpers by name, so executors without an
    installed copy need the source.
    """
    context = spark.sparkContext
    if getattr(context, _SHIPPED, False):
        return
    package = Path(__file__).resolve().parents[1]
    target = os.path.join(tempfile.mkdtemp(prefix="basketry-package-"), f"{package.name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    context.addPyFile(target)
    setattr(context, _SHIPPED, True)


def text_slices(frames: Iterator[pd.DataFrame], column: str = "text",
                budget: int = TEXT_BUDGET) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into runs of rows of about ``budget`` characters, nulls as empty text.

    A batch is cut by its texts' lengths, so memory in a task follows the
    longest text and not the number of rows in a batch.
    """
    for frame in frames:
        texts = frame[column].fillna("")
        run = (texts.str.len().cumsum() // budget).to_numpy()
        frame = frame.assign(**{column: texts})
        for _, part in frame.groupby(run, sort=True):
            yield part
