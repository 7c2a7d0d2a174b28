"""Tests that jobs that iterate, store or publish return no rows when the input tables are empty."""

import pytest

from levybook.plans import audit, daily, estimates, live, upkeep


@pytest.mark.parametrize(
    "query",
    [
        daily.html_report_publish,
        daily.xml_report_export,
        daily.daily_snapshot_save,
        audit.clipped_amount_baselines,
        audit.missing_statement_gaps,
        estimates.office_mix_clusters,
        upkeep.late_file_rerun,
        upkeep.report_backfill_resume,
        live.stream_line_totals,
    ],
)
def test_empty_input_returns_no_rows(spark, config, query):
    assert query(spark, config.folder).isEmpty()
