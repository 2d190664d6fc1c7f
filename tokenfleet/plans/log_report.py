"""The log analyser's outputs: a text summary, hourly rates as CSV and the error analysis as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import DEFAULT_NOW
from ..operators import logs
from ..sources.sinks import export_csv, export_json, export_text


def error_analysis(lines: DataFrame, now=DEFAULT_NOW, hours: float = 24) -> DataFrame:
    """All recent errors counted by type, component and message, and every correlation chain with its messages.

    One row for each group, named by ``section`` (``type``, ``component``, ``message`` or ``chain``) and ``name``; the last three columns are
    those of a chain."""
    events = logs.error_events(lines, now, hours)
    none = [F.lit(None).cast("string").alias("first_line"), F.lit(None).cast("string").alias("last_line"),
            F.lit(None).cast("array<string>").alias("messages")]
    counted = [(logs.errors_by_type(events), "type", "error_type"), (logs.component_counts(events), "component", "component"),
               (logs.top_error_messages(events), "message", "message_prefix")]
    out = logs.correlation_chains(events).select(F.lit("chain").alias("section"), F.col("correlation_id").alias("name"),
                                                 F.col("error_count").alias("count"), "first_line", "last_line", "messages")
    for df, section, name in counted:
        out = out.unionByName(df.select(F.lit(section).alias("section"), F.col(name).alias("name"), "count", *none))
    return out


VALIDATION = r"Validation [^:]+ for token [^:]+: (PASSED|FAILED)"


def report_sections(lines: DataFrame, now=DEFAULT_NOW, hours: float = 24, components: int = 5, latest_hours: int = 24) -> DataFrame:
    """The report's detail sections as ``(section, item, value)``: the validation pass rate in percent, recent errors by type, the
    ``components`` with most of them, and the mean processing rate of each of the ``latest_hours`` last hours that have one."""
    outcome = F.regexp_extract("line", VALIDATION, 1)
    passed, every = F.count_if(outcome == "PASSED"), F.count_if(outcome != "")
    validation = logs.main_lines(lines).agg(F.when(every > 0, F.lit(100.0) * passed / every).otherwise(F.lit(0.0)).alias("value"))
    events = logs.error_events(lines, now, hours)
    rates = logs.hourly_rates(logs.progress_samples(lines)).orderBy(F.col("hour").desc()).limit(latest_hours)
    parts = [(validation, "validation", F.lit("pass_rate"), "value"),
             (logs.errors_by_type(events), "error_type", F.col("error_type"), "count"),
             (logs.errors_by_component(events, components), "component", F.col("component"), "count"),
             (rates, "hour", F.substring(F.col("hour").cast("string"), 1, 16), "avg_rate")]
    rows = [df.select(F.lit(section).alias("section"), item.alias("item"), F.col(value).cast("double").alias("value"))
            for df, section, item, value in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


def write_log_report(lines: DataFrame, out_dir: str, now=DEFAULT_NOW, hours: float = 24) -> dict:
    """Write ``summary.txt``, ``hourly_rates.csv`` (skipped when empty) and ``error_analysis.json`` under
    ``out_dir``; returns the summary values."""
    report = logs.health_report(lines, now, hours).first().asDict()
    text = [f"{k}: {v}" for k, v in report.items()]
    # Few rows, whatever the size of the logs.
    sections = report_sections(lines, now, hours).collect()
    for section in dict.fromkeys(r.section for r in sections):
        found = [r for r in sections if r.section == section]
        text += ["", f"[{section}]", *(f"{r.item or 'none'}: {r.value:g}" for r in found if r.value is not None)]
    export_text(lines.sparkSession, text, f"{out_dir}/summary.txt")
    export_csv(logs.hourly_rates(logs.progress_samples(lines)).orderBy("hour"), f"{out_dir}/hourly_rates.csv")
    export_json(error_analysis(lines, now, hours), f"{out_dir}/error_analysis.json", single_file=False)
    return report


# What report_sections returns with its defaults.
LOG_REPORT_SECTIONS_SQL = r"""
WITH main AS (SELECT line, nullif(regexp_extract(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), '') AS t,
                     regexp_extract(line, 'Validation [^:]+ for token [^:]+: (PASSED|FAILED)', 1) AS v,
                     regexp_extract(line, 'Progress: [0-9.]+% \| Records: [0-9,]+ \| Rate: ([0-9.]+)/sec', 1) AS rate
              FROM log_lines WHERE ends_with(file_path, 'sync_audit.log')),
err AS (SELECT lower(CASE WHEN strpos(line, '] - ') > 0 THEN substr(line, strpos(line, '] - ') + 4) ELSE '' END) AS m,
               CASE WHEN regexp_matches(line, '- [A-Z]+:[A-Z_]+ \[[^\]]*\]')
                    THEN regexp_extract(line, '- ([A-Z]+):[A-Z_]+ \[[^\]]*\]', 1) END AS component
        FROM (SELECT *, TRY_CAST(nullif(regexp_extract(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), '') AS TIMESTAMP) AS t
              FROM log_lines WHERE ends_with(file_path, 'sync_errors.log'))
        WHERE regexp_extract(line, '- (DEBUG|INFO|WARNING|ERROR|CRITICAL) -', 1) IN ('ERROR', 'CRITICAL')
          AND (t IS NULL OR t >= TIMESTAMP '2024-05-31 00:00:00'))
SELECT 'validation' AS section, 'pass_rate' AS item,
       coalesce(100.0 * count(*) FILTER (WHERE v = 'PASSED') / nullif(count(*) FILTER (WHERE v <> ''), 0), 0)::DOUBLE AS value FROM main
UNION ALL
SELECT 'error_type', CASE WHEN contains(m, 'timeout') THEN 'timeout' WHEN contains(m, 'connection') THEN 'connection'
       WHEN contains(m, 'permission') OR contains(m, 'access') THEN 'permission' WHEN contains(m, 'validation') THEN 'validation'
       ELSE 'other' END AS item, count(*) FROM err GROUP BY item
UNION ALL
SELECT * FROM (SELECT 'component', component, count(*) AS n FROM err GROUP BY component ORDER BY n DESC, component NULLS LAST LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'hour', strftime(date_trunc('hour', TRY_CAST(t AS TIMESTAMP)), '%Y-%m-%d %H:00') AS h, avg(TRY_CAST(rate AS DOUBLE)) FROM main
               WHERE rate <> '' AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL GROUP BY h ORDER BY h DESC LIMIT 24)
"""
