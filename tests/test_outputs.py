"""Written outputs: log report files, CSV and JSON exports, quarantine appends and session upserts."""

import os

from pyspark.sql import functions as F

from tokenfleet.operators import logs, reports
from tokenfleet.plans import log_report
from tokenfleet.sources.sinks import export_csv, export_json
from tokenfleet.tables import read_table


def test_log_report_writes_text_csv_and_json(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.01", "log_lines")
    values = log_report.write_log_report(lines, f"{scratch}/report")
    assert set(os.listdir(f"{scratch}/report")) == {"summary.txt", "hourly_rates.csv", "error_analysis.json"}
    text = spark.read.text(f"{scratch}/report/summary.txt").collect()
    assert any(r.value.startswith("total_records: ") for r in text)
    csv = spark.read.option("header", True).csv(f"{scratch}/report/hourly_rates.csv")
    assert csv.count() == logs.hourly_rates(logs.progress_samples(lines)).count()
    analysis = spark.read.json(f"{scratch}/report/error_analysis.json")
    events = logs.error_events(lines)
    counts = {r.section: r["total"] for r in analysis.groupBy("section").agg(F.sum("count").alias("total")).collect()}
    assert counts["type"] == counts["component"] == counts["message"] == events.count()
    assert analysis.where("section = 'message'").count() == logs.top_error_messages(events).count()
    assert values["errors"] >= 0


def test_empty_csv_export_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], "hour timestamp_ntz, avg_rate double")
    assert export_csv(empty, f"{scratch}/none.csv") is False
    assert not os.path.exists(f"{scratch}/none.csv")


def test_run_summary_exports_as_json(spark, data_root, scratch):
    summary = reports.run_summary(read_table(spark, f"{data_root}/sf0.01", "sync_sessions"))
    export_json(summary, f"{scratch}/run_summary")
    assert spark.read.json(f"{scratch}/run_summary").count() == summary.count()


def test_command_line_runs_a_job_and_the_log_report(spark, data_root, scratch, capsys):
    from tokenfleet.__main__ import main
    main(["run", "duplicate_summary", "--tables", f"{data_root}/sf0.01", "--out", f"{scratch}/dup", "--format", "json"])
    assert spark.read.json(f"{scratch}/dup").count() == 1
    main(["logs", "--tables", f"{data_root}/sf0.01", "--out", f"{scratch}/logs", "--now", "2024-06-01T00:00:00"])
    assert "total_records" in capsys.readouterr().out
    assert os.path.isdir(f"{scratch}/logs/summary.txt")
