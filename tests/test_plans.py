"""Physical plans: no Python in batch jobs, aggregates instead of key windows, pruned scans, top-k."""


from vidpulse.plans import activity, gold, ingest, reports, silver
from vidpulse.schemas import POLLS, VISITOR_ROWS
from vidpulse.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_no_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (gold.performance_from_raw(spark, folder), gold.audience_from_raw(spark, folder, "2027-01-01"),
               reports.platform_distribution(spark, folder)):
        text = plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in text


def test_latest_per_key_is_an_aggregate_not_a_window(spark, data_dir):
    records = read_table(spark, f"{data_dir}/sf0.001", "visitor_records")
    text = plan(silver.current_visitors(records))
    assert "Window" not in text
    assert "partial_max(" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = activity.daily_active_visitors(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    assert "visitor_key" in scan and "last_active_at" in scan
    assert "visitor_identity" not in scan and "batch_key" not in scan


def test_top_k_is_a_bounded_sort(spark, data_dir):
    df = reports.top_visitors_by_frequency(spark, f"{data_dir}/sf0.001", "2027-01-01")
    assert "TakeOrderedAndProject" in plan(df)


def test_curves_and_payloads_stay_where_they_are_read(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    polls = [read_table(spark, folder, name) for name in ("stat_polls", "curve_polls")]
    for df in (gold.performance_from_raw(spark, folder), ingest.performance_from_polls(*polls)):
        tree = df._jdf.queryExecution().executedPlan()
        stack, moved = [tree], []
        while stack:
            node = stack.pop()
            if node.nodeName() == "AdaptiveSparkPlan":
                stack.append(node.initialPlan())
            if node.nodeName() == "Exchange":
                moved.append(node.schema().simpleString())
            stack += [node.children().apply(i) for i in range(node.children().size())]
        assert moved and not any("array<" in schema or "payload" in schema or "body" in schema for schema in moved)


def test_repeated_visitors_are_counted_without_copies_of_rows(spark, work_dir):
    spark.createDataFrame([], VISITOR_ROWS).write.parquet(f"{work_dir}/visitor_records.parquet")
    assert "Expand" not in plan(activity.visitor_record_conflicts(spark, work_dir))


def test_digests_are_worked_out_for_usable_polls_only(spark, work_dir):
    spark.createDataFrame([], POLLS).write.parquet(f"{work_dir}/stat_polls.parquet")
    text = plan(ingest.usable_polls(read_table(spark, work_dir, "stat_polls")))
    assert "sha2" in text and not any("sha2" in line for line in text.split("\n") if "Filter" in line)
