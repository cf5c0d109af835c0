"""The end-to-end refresh: gate, exports, current inputs and resuming a stopped run."""

from __future__ import annotations

import os
import tempfile

import pytest
from workpulse.operators import quality
from workpulse.plans.refresh import EXPORTS, Refresh, gated_export
from workpulse.sources.store import LayerStore


def new_store(spark) -> LayerStore:
    return LayerStore(spark, tempfile.mkdtemp(prefix="workpulse-store-"))


def test_failing_gate_raises_and_exports_nothing(spark, small_dir):
    store = new_store(spark)
    with pytest.raises(quality.QualityGateFailed) as failed:
        Refresh(spark, small_dir, store).run()
    rows = failed.value.report.collect()
    assert len(rows) == 17 and {r.model_status for r in rows} == {"FAIL"}
    assert all(r.expectation and r.where_to_fix and r.checked_at for r in rows)
    assert store.read_current("quality_report").count() == 17
    with pytest.raises(quality.QualityGateFailed):
        gated_export(spark, store)
    assert not any(os.path.exists(f"{store.root}/{name}") for name, _ in EXPORTS)
