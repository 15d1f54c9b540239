"""Tests for pipeline optimizations: concurrent steps, hash-based conflict detection and holdout-only metrics."""

from threading import Event

import pytest

from barcast.columns import MODEL_INPUTS
from barcast.sources.outputs import write_table
from barcast.workspace import run_in_background


def test_background_step_runs_concurrently_and_completes_by_context_exit(spark):
    context_entered = Event()
    with run_in_background(spark, lambda: context_entered.wait(30)) as (future,):
        context_entered.set()
    assert future.done() and future.result()


def test_background_step_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError), run_in_background(spark, lambda: 1 / 0):
        pass
