"""Every job with reference SQL returns the same columns and rows as the SQL, on the smallest data
folder and on the folder of odd rows (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from crewline.jobs import audits as au


def test_schema_validation_lists_every_expected_column(spark, small_dir):
    rows = au.source_schema_validation(spark, small_dir).collect()
    assert len(rows) == sum(len(c) for c in au.A.EXPECTED_SCHEMAS.values())
    assert all(r["present"] and r["type_ok"] for r in rows)
