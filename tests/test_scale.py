"""Tests for the query plan properties that determine whether jobs scale on a large cluster."""

import re
from functools import partial
from itertools import accumulate, product
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from levybook import runtime
from levybook.errors import ConfigurationError
from levybook.jobs import daily
from levybook.jobs.ledger_upkeep import MergedLedger
from levybook.jobs.loading import StatementLoad
from levybook.models import peers
from levybook.operators import clipping, report
from levybook.operators.graph import connected_components
from levybook.operators.prefix_sum import with_running_sum
from levybook.operators.replays import deduplicate_records
from levybook.plans import allocation, configuration, inbox, reports
from levybook.plans.dataset import Dataset
from levybook.sinks import documents
from levybook.sinks.stored_table import StoredTable
from levybook.streaming.inbox import StatementIngest
from tests.builders import (
    MAY_14,
    YEAR,
    create_df,
    inbox_file,
    record,
    collect_sorted_rows,
    build_statement,
)


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain_plan


def test_rule_match_uses_broadcast_joins_without_shuffle(spark, generated_dir, plan_of):
    plan = plan_of(allocation.rule_match(spark, generated_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert " Exchange" not in plan


def test_statement_scan_decodes_once_in_jvm_without_shuffle(
    spark, generated_dir, plan_of
):
    plan = plan_of(inbox.statement_scan(spark, generated_dir))
    assert plan.count("sequence(") == 1
    assert not any(
        operator in plan for operator in (" Exchange", "Python", "Arrow", "Pandas")
    )


def test_statement_select_prunes_content_column(spark, generated_dir, plan_of):
    assert "content" not in plan_of(
        inbox.statement_select(spark, generated_dir), "formatted"
    )


def test_rule_filter_pushes_predicates_down_to_scan(spark, generated_dir, plan_of):
    plan = plan_of(allocation.rule_filter(spark, generated_dir), "formatted")
    assert "EqualTo(budget,0)" in plan and "StringStartsWith(code,413007)" in plan
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.district_pivot,
        reports.named_subtotals,
        reports.all_district_report,
        reports.district_group_report,
        reports.monthly_revenue_report,
        reports.year_to_date_totals,
        reports.classification_rollup,
        allocation.ledger_report_reconciliation,
        allocation.rule_change_restatement,
        allocation.rule_overlaps,
    ],
)
def test_reports_scan_ledger_once_without_cross_joins(
    spark, generated_dir, plan_of, query
):
    plan = plan_of(query(spark, generated_dir), "formatted")
    assert plan.count("ledger_records.parquet") == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rule_numbering_avoids_collect_list_and_subqueries(
    spark, generated_dir, plan_of
):
    plan = plan_of(configuration.rule_table(spark, generated_dir))
    assert "collect_list" not in plan and "Subquery" not in plan


def test_deduplication_shuffles_only_duplicate_candidates(
    spark, generated_dir, plan_of
):
    plan = plan_of(deduplicate_records(Dataset(spark, generated_dir).ledger()))
    assert plan.count(" Exchange") == 1 and plan.index(" Exchange") < plan.index(
        "LeftSemi"
    )


@pytest.mark.parametrize("job", ["daily run", "load", "upsert", "ingest"])
def test_each_statement_is_read_once(spark, config, out, job):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("binary", useArrow=False)
    def count_read(content):
        read_count.add(1)
        return content

    rows = [
        inbox_file(1, "FT0105D1.101", build_statement(record(5))),
        inbox_file(2, "FT0105D2.101", b""),
    ]
    files_df = create_df(spark, "statement_files", rows).withColumn(
        "content", count_read("content")
    )
    if job == "daily run":
        options = daily.RunOptions(YEAR, MAY_14, write_xml=True, save_tables=True)
        daily.run(
            files_df,
            create_df(spark, "contribution_archives", []),
            config,
            out,
            options,
        ).collect()
    elif job == "load":
        StatementLoad(config, out, YEAR).run(files_df)
    elif job == "upsert":
        MergedLedger(config, out).start_from(create_df(spark, "ledger_records", []))
        MergedLedger(config, out).merge(files_df, YEAR)
    else:
        ingest = StatementIngest(config, out, YEAR)
        ingest.store(ingest.transform(files_df), 0)
    assert read_count.value == len(rows)


def test_broadcast_hint_is_applied_only_within_size_limit(spark, config, plan_of):
    assert "ResolvedHint" in plan_of(
        runtime.broadcast_if_small(config.rules), "extended"
    )
    assert "ResolvedHint" not in plan_of(
        runtime.broadcast_if_small(config.rules, limit_bytes=100), "extended"
    )
    assert "ResolvedHint" not in plan_of(
        runtime.broadcast_if_small(spark.range(3)), "extended"
    )
    assert "ResolvedHint" in plan_of(
        runtime.prepare_lookup(spark.range(3), limit_bytes=48), "extended"
    )
    assert "ResolvedHint" not in plan_of(
        runtime.prepare_lookup(spark.range(4), limit_bytes=48), "extended"
    )


@pytest.mark.parametrize(
    "wide",
    ["repeat('x', 999)", "array_repeat(struct(id), 99)", "map(id, sequence(1, 200))"],
)
def test_lookup_with_few_wide_rows_is_not_broadcast(spark, plan_of, wide):
    wide_df = spark.range(1).selectExpr(f"{wide} AS value")
    assert "ResolvedHint" not in plan_of(
        runtime.prepare_lookup(wide_df, limit_bytes=1000), "extended"
    )


@pytest.mark.parametrize("limit_bytes, parts", [(1600, 1), (400, 4)])
def test_oversized_grid_is_chunked_without_losing_cells(
    spark, plan_of, limit_bytes, parts
):
    grid_df = runtime.with_grid(
        spark.range(2).toDF("day"), "grid", spark.range(100), limit_bytes
    )
    rows = grid_df.collect()
    assert (
        len(rows) == 2 * parts
        and "CartesianProduct" not in plan_of(grid_df)
        and "NestedLoop" not in plan_of(grid_df)
    )
    assert sorted((row.day, cell.id) for row in rows for cell in row.grid) == list(
        product(range(2), range(100))
    )


def test_report_is_unchanged_when_grid_is_chunked(spark, awkward_dir):
    with mock.patch.object(
        report, "with_grid", partial(runtime.with_grid, limit_bytes=40)
    ):
        chunked_df = reports.all_district_report(spark, awkward_dir)
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(
        reports.all_district_report(spark, awkward_dir)
    )


def test_clipping_uses_coarse_cell_join_key_for_large_group(spark, plan_of):
    group_exprs = (
        "'101' AS office",
        "0 AS budget",
        "'1101' AS chapter",
        "'11010100' AS code",
    )
    with mock.patch.object(
        clipping, "checkpoint", wraps=runtime.checkpoint
    ) as checkpoint_spy:
        clipping.compute_clipped_baselines(
            spark.range(1, 50_000).selectExpr(*group_exprs, "id AS amount")
        )
    assert re.search(
        r"Join \[[^]]*coarse_cell", plan_of(checkpoint_spy.call_args.args[0])
    )


def test_clustering_limits_axes_per_task_regardless_of_chapter_count(spark):
    columns = (
        "string(id % 5) AS office",
        "0 AS budget",
        "string(id) AS chapter",
        "string(id) AS code",
    )
    with mock.patch.object(peers, "spread", wraps=runtime.spread) as spread_spy:
        peers.find_peer_groups(
            spark.range(3000).selectExpr(*columns), axes_per_task=100
        )
    assert spread_spy.call_args.args[0].select("axis").distinct().count() < 100


def test_intermediate_results_are_staged_in_shared_folder(spark):
    (path,) = runtime.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert runtime.get_shared_folder(spark).removeprefix("file:") in path


def test_cluster_requires_configured_shared_folder():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_retried_tasks_write_complete_output_exactly_once(spark, out):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a lost executor, made up for the test")

    pages_df = spark.range(6, numPartitions=2).selectExpr(
        "concat(id, '.html') file_name", "binary(string(id)) content"
    )
    flaky_df = pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema)
    assert documents.publish(flaky_df, f"{out}/pages") == 6
    assert {
        page.name: page.read_text() for page in Path(out, "pages").glob("*.html")
    } == {f"{number}.html": str(number) for number in range(6)}
    table = StoredTable(spark, f"{out}/table")
    table.append(flaky_df)
    for materialized_df in (
        table.read(),
        runtime.stage(flaky_df),
        runtime.checkpoint(flaky_df),
    ):
        assert collect_sorted_rows(materialized_df) == collect_sorted_rows(pages_df)


def test_connected_components_converges_on_long_chain(spark):
    chain = [
        (node, [other for other in (node - 1, node, node + 1) if 0 <= other < 12])
        for node in range(12)
    ]
    graph_df = spark.createDataFrame(
        [*chain, (20, [20])], "node int, neighbours array<int>"
    )
    assert collect_sorted_rows(connected_components(graph_df), "node", "component") == [
        *((node, 0) for node in range(12)),
        (20, 20),
    ]


def test_running_sum_spans_range_partitions_of_hot_key(spark):
    num_rows = 400_000
    skewed_df = spark.range(num_rows).selectExpr(
        "if(id < 9, 'cold', 'hot') AS key", "id", "abs(hash(id)) AS value"
    )
    summed_df = with_running_sum(skewed_df, ["key"], ["id"], "value")
    hot_pdf = summed_df.where("key = 'hot'").orderBy("id").toPandas()
    assert len(summed_df.inputFiles()) > 1, "the rows should fill several ranges"
    assert list(hot_pdf["running"]) == list(accumulate(hot_pdf["value"]))
    assert collect_sorted_rows(
        summed_df.where("running = group_total"), "key", "id"
    ) == [("cold", 8), ("hot", num_rows - 1)]
