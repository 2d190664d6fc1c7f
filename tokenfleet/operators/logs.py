"""Analytics over the sync tool's own log files, one row per text line (``file_path``, ``line_no``, ``line``).

Fields are pulled out with regular expressions on the JVM.  Order within a file comes from ``line_no``;
windows are partitioned by file, which log rotation keeps to a bounded size.  Every other report is a
filter plus an aggregate that combines partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import logfields as LF
from ..functions.text import first_match_label, strip_ws
from ..functions.time import DEFAULT_NOW, MICROS_PER_HOUR, minus_hours, truncate
from ..functions.paths import folder_name

PROGRESS = r"Progress: ([0-9.]+)% \| Records: ([0-9,]+) \| Rate: ([0-9.]+)/sec"
BULK_INSERT = r"Bulk insert completed successfully: ([0-9]+) records"
OUTCOMES = (
    ("ipfs", r"IPFS FETCH for token [^:]+: (SUCCESS|FAILED)", "SUCCESS"),
    ("sql", r"Database [^:]+: (SUCCESS|FAILED)", "SUCCESS"),
    ("validation", r"Validation .+? for token [^:]+: (PASSED|FAILED)", "PASSED"),
)
# Categories of error lines, by the first keyword found in the lower-cased whole line.
LINE_CATEGORIES = (("timeout", ("timeout",)), ("connection", ("connection",)), ("validation", ("validation",)),
                   ("ipfs", ("ipfs",)), ("database", ("database", "sql")))
# Types of error events, by the first keyword found in the lower-cased message.
MESSAGE_TYPES = (("timeout", ("timeout",)), ("connection", ("connection",)), ("permission", ("permission", "access")),
                 ("validation", ("validation",)))
DEFAULT_ACTIVITY_PATTERN = r"(Progress:|COMPLETED|ERROR|Database.*completed|Started|IPFS)"
SIGNATURE = r"ERROR.*:"


def main_lines(lines: DataFrame) -> DataFrame:
    return lines.where(LF.is_main_log(F.col("file_path")))


def error_lines(lines: DataFrame) -> DataFrame:
    return lines.where(LF.is_error_log(F.col("file_path")))


def parse_logs(lines: DataFrame, operation_pattern: str = LF.DEFAULT_OPERATION_PATTERN) -> DataFrame:
    """Every line with its stripped text and independently found fields."""
    line = F.col("line")
    return lines.select("file_path", "line_no", strip_ws(line).alias("raw_line"),
                        *LF.parsed_fields(line, operation_pattern))


def progress_samples(lines: DataFrame) -> DataFrame:
    """Percent, records and rate of every progress line of the main logs."""
    line = F.col("line")
    return (main_lines(lines).where(line.rlike(PROGRESS))
            .select("file_path", "line_no", LF.first_timestamp(line).alias("timestamp"),
                    F.regexp_extract(line, PROGRESS, 1).try_cast("double").alias("percent"),
                    F.regexp_replace(F.regexp_extract(line, PROGRESS, 2), ",", "").try_cast("bigint").alias("records"),
                    F.regexp_extract(line, PROGRESS, 3).try_cast("double").alias("rate")))


def operation_outcomes(lines: DataFrame) -> DataFrame:
    """Success and failure counts and rates of fetch, SQL and validation lines, in one pass."""
    line = F.col("line")
    aggs = []
    for name, pattern, good in OUTCOMES:
        outcome = F.regexp_extract(line, pattern, 1)
        aggs += [F.count_if(outcome == good).alias(f"{name}_s"), F.count_if(outcome == "FAILED").alias(f"{name}_f")]
    counts = main_lines(lines).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("operation"), F.col(f"{n}_s").alias("success"),
                              F.col(f"{n}_f").alias("failed")) for n, _, _ in OUTCOMES])
    return (counts.select(F.explode(rows).alias("o")).select("o.*")
            .withColumn("success_rate", F.when(F.col("success") + F.col("failed") > 0,
                                               F.lit(100.0) * F.col("success") / (F.col("success") + F.col("failed")))
                        .otherwise(F.lit(0.0))))


def bulk_insert_events(lines: DataFrame) -> DataFrame:
    """Time and row count of every completed bulk insert in the main logs."""
    line = F.col("line")
    return (main_lines(lines).where(line.rlike(BULK_INSERT))
            .select("file_path", "line_no", LF.first_timestamp(line).alias("timestamp"),
                    F.regexp_extract(line, BULK_INSERT, 1).try_cast("bigint").alias("record_count")))


def error_patterns(lines: DataFrame) -> DataFrame:
    """Error and critical lines of the main logs counted by the first keyword of the whole line."""
    line = F.col("line")
    hits = main_lines(lines).where(line.contains(" ERROR ") | line.contains(" CRITICAL "))
    return (hits.select(first_match_label(F.lower(line), LINE_CATEGORIES, "other").alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("count")))


def _not_before(ts, now, hours):
    return ts.isNull() | (ts >= minus_hours(now, hours))


def error_events(lines: DataFrame, now=DEFAULT_NOW, hours: float = 24) -> DataFrame:
    """ERROR and CRITICAL lines of the error logs that are undated or not older than ``now - hours``."""
    parsed = parse_logs(error_lines(lines)).drop("raw_line")
    return parsed.where(F.col("level").isin("ERROR", "CRITICAL") & _not_before(F.col("timestamp"), now, hours))


def errors_by_type(events: DataFrame) -> DataFrame:
    msg = F.lower(F.coalesce(F.col("message"), F.lit("")))
    return (events.select(first_match_label(msg, MESSAGE_TYPES, "other").alias("error_type"))
            .groupBy("error_type").agg(F.count(F.lit(1)).alias("count")))


def component_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("component").agg(F.count(F.lit(1)).alias("count"))


def errors_by_component(events: DataFrame, n: int = 5) -> DataFrame:
    return component_counts(events).orderBy(F.col("count").desc(), F.col("component").asc_nulls_last()).limit(n)


def top_error_messages(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.substring("message", 1, 100).alias("message_prefix"))
            .agg(F.count(F.lit(1)).alias("count")))


def correlation_chains(events: DataFrame) -> DataFrame:
    """Error events per correlation id in log order; the literal ``N/A`` is a chain too."""
    pos = F.struct("file_path", "line_no")
    at = lambda s: F.concat(s["file_path"], F.lit(":"), s["line_no"].cast("string"))
    chains = (events.where(F.col("correlation_id").isNotNull())
              .groupBy("correlation_id")
              .agg(F.count(F.lit(1)).alias("error_count"), F.min(pos).alias("__first"), F.max(pos).alias("__last"),
                   F.array_sort(F.collect_list(F.struct("file_path", "line_no", "message"))).alias("__m")))
    return chains.select("correlation_id", "error_count", at(F.col("__first")).alias("first_line"),
                         at(F.col("__last")).alias("last_line"), F.transform("__m", lambda s: s["message"]).alias("messages"))


# Lines of a log file that one task puts in order.
LINES_PER_CHUNK = 1 << 16


def error_timeline(lines: DataFrame, now=DEFAULT_NOW, hours: float = 24) -> DataFrame:
    """Error events of the error logs since the cutoff, each with the stack-trace lines that follow it."""
    parsed = parse_logs(error_lines(lines))
    kept = parsed.where(~F.coalesce(F.col("timestamp") < minus_hours(now, hours), F.lit(False)))
    is_event = F.coalesce(F.col("level").isin("ERROR", "CRITICAL"), F.lit(False))
    # A line belongs to the last event up to it: the last one in its chunk of the file, else the last of the chunks before.
    marked = (kept.withColumn("__is_event", is_event).withColumn("__chunk", F.floor(F.col("line_no") / F.lit(LINES_PER_CHUNK)))
              .withColumn("__at", F.when(is_event, F.col("line_no"))))
    inside = Window.partitionBy("file_path", "__chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_path").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marked.groupBy("file_path", "__chunk").agg(F.max("__at").alias("__last"))
               .select("file_path", "__chunk", F.max("__last").over(before).alias("__carried")))
    numbered = (marked.withColumn("__own", F.max("__at").over(inside)).join(carried, ["file_path", "__chunk"])
                .withColumn("__event", F.coalesce("__own", "__carried")))
    traces = (numbered.where(~F.col("__is_event") & F.col("__event").isNotNull() & F.col("raw_line").contains("Stack Trace:"))
              .groupBy("file_path", "__event")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", F.col("raw_line").alias("t")))).alias("__t")))
    events = numbered.where(F.col("__is_event"))
    return (events.join(traces, ["file_path", "__event"], "left")
            .select("file_path", "line_no", "timestamp", "level", "component", "operation", "correlation_id",
                    "message",
                    F.coalesce(F.array_join(F.transform("__t", lambda s: s["t"]), "\n"), F.lit("")).alias("stack_trace")))


def hourly_rates(samples: DataFrame, by=()) -> DataFrame:
    """Mean, min and max rate and sample count per clock hour of progress samples with a valid time."""
    return (samples.where(F.col("timestamp").isNotNull())
            .groupBy(*by, truncate(F.col("timestamp"), MICROS_PER_HOUR).alias("hour"))
            .agg(F.avg("rate").alias("avg_rate"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                 F.count(F.lit(1)).alias("samples")))


def health_report(lines: DataFrame, now=DEFAULT_NOW, hours: float = 24) -> DataFrame:
    """The log analyser's summary: totals, success rates, error rate and four warning flags."""
    line = F.col("line")
    main = main_lines(lines)
    progress = progress_samples(lines)
    prog = progress.agg(F.coalesce(F.max("records"), F.lit(0)).alias("total_records"),
                        F.max_by("rate", F.struct("file_path", "line_no")).alias("last_rate"),
                        F.avg("rate").alias("mean_rate"))
    ipfs = F.regexp_extract(line, OUTCOMES[0][1], 1)
    sql = F.regexp_extract(line, OUTCOMES[1][1], 1)
    ops = main.agg(F.count_if(ipfs == "SUCCESS").alias("__is"), F.count_if(ipfs != "").alias("__ia"),
                   F.count_if(sql == "SUCCESS").alias("__ss"), F.count_if(sql != "").alias("__sa"),
                   F.count_if(line.contains("Bulk insert completed successfully:")).alias("bulk_inserts"))
    errs = error_events(lines, now, hours).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_if(F.coalesce(F.lower(F.col("message")).contains("timeout"), F.lit(False))).alias("timeouts"))
    rate = lambda s, a: F.when(F.col(a) > 0, F.lit(100.0) * F.col(s) / F.col(a)).otherwise(F.lit(0.0))
    return (prog.crossJoin(ops).crossJoin(errs)
            .select("total_records", "last_rate", "mean_rate", rate("__is", "__ia").alias("ipfs_rate"),
                    rate("__ss", "__sa").alias("sql_rate"), "bulk_inserts", "errors", "timeouts",
                    (F.lit(100.0) * F.col("errors") / F.greatest(F.col("total_records"), F.lit(1))).alias("error_rate"))
            .withColumns({"low_fetch": F.col("ipfs_rate") < 90, "sql_problem": F.col("sql_rate") < 95,
                          "many_timeouts": F.col("timeouts") > F.lit(0.3) * F.col("errors"),
                          "no_bulk": (F.col("bulk_inserts") == 0) & (F.col("total_records") > 10000)}))


def latest_status(lines: DataFrame) -> DataFrame:
    """Per machine (folder of the log) and day: last progress line, last session start, completed sources
    and latest rate."""
    line = F.col("line")
    dated = (main_lines(lines).withColumn("__ts", LF.first_timestamp(line)).where(F.col("__ts").isNotNull())
             .withColumn("machine", folder_name(F.col("file_path")))
             .withColumn("day", F.to_date(F.col("__ts"))))
    order = F.struct("line_no", "file_path")
    last_of = lambda cond, value: F.max_by(F.when(cond, value), F.when(cond, order))
    started = line.contains("Started sync session")
    first_two = F.array_join(F.slice(F.split(line, " "), 1, 2), " ")
    return dated.groupBy("machine", "day").agg(
        last_of(line.contains("Progress:"), line).alias("last_progress"),
        last_of(started, first_two).alias("session_started"),
        F.count_if(line.rlike("Database.*processing completed")).alias("databases_completed"),
        F.nullif(last_of(line.contains("Rate:"), F.regexp_extract(line, r"([0-9]+\.[0-9]+/sec)", 1)), F.lit(""))
        .alias("latest_rate"))


def error_signatures(lines: DataFrame, last: int = 5, top: int = 3) -> DataFrame:
    """Per error log file: line count, last lines and most frequent error signatures."""
    err = error_lines(lines)
    recent = Window.partitionBy("file_path").orderBy(F.col("line_no").desc())
    tails = (err.withColumn("__rn", F.row_number().over(recent)).where(F.col("__rn") <= last)
             .groupBy("file_path").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__l")))
    sigs = (err.withColumn("pattern", F.regexp_extract(F.col("line"), SIGNATURE, 0)).where(F.col("pattern") != "")
            .groupBy("file_path", "pattern").agg(F.count(F.lit(1)).alias("count")))
    rank = Window.partitionBy("file_path").orderBy(F.col("count").desc(), F.col("pattern").desc())
    best = (sigs.withColumn("__rn", F.row_number().over(rank)).where(F.col("__rn") <= top)
            .groupBy("file_path").agg(F.array_sort(F.collect_list(F.struct("__rn", "pattern", "count"))).alias("__p")))
    counts = err.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    return (counts.join(tails, "file_path", "left").join(best, "file_path", "left")
            .select("file_path", "line_count",
                    F.transform("__l", lambda s: s["line"]).alias("last_lines"),
                    F.coalesce(F.transform("__p", lambda s: F.struct(s["pattern"].alias("pattern"),
                                                                     s["count"].alias("count"))),
                               F.array().cast("array<struct<pattern:string,count:bigint>>")).alias("top_patterns")))


def recent_activity(lines: DataFrame, pattern: str = DEFAULT_ACTIVITY_PATTERN, tail: int = 50,
                    keep: int = 10) -> DataFrame:
    """Of each main log's last ``tail`` lines, the last ``keep`` that match ``pattern``."""
    w = Window.partitionBy("file_path").orderBy(F.col("line_no").desc())
    last = main_lines(lines).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= tail)
    hits = last.where(F.col("line").rlike(pattern)).withColumn("__k", F.row_number().over(w)).where(F.col("__k") <= keep)
    return hits.select("file_path", "line_no", "line")


def search_logs(lines: DataFrame, term: str) -> DataFrame:
    """Every line containing ``term`` literally (case-sensitive, no trimming)."""
    return lines.where(F.col("line").contains(F.lit(term))).select("file_path", "line_no", "line")


# --- expected-result SQL -----------------------------------------------------------------------------

_WS = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]"
SQL_TS = ("try_strptime(regexp_extract(line, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1), "
          "'%Y-%m-%d %H:%M:%S')")
SQL_LEVEL = "nullif(regexp_extract(line, '- (DEBUG|INFO|WARNING|ERROR|CRITICAL) -', 1), '')"
_COMP = r"'- ([A-Z]+):([A-Z_]+) \[([^\]]*)\]'"
SQL_COMP = [f"CASE WHEN regexp_matches(line, {_COMP}) THEN regexp_extract(line, {_COMP}, {i}) END" for i in (1, 2, 3)]
SQL_MSG = ("CASE WHEN strpos(line, '] - ') > 0 THEN regexp_replace(substr(line, strpos(line, '] - ') + 4), "
           f"'^{_WS}+|{_WS}+$', '', 'g') END")
_SQL_FIELDS = (f"{SQL_TS} AS timestamp, {SQL_LEVEL} AS level, {SQL_COMP[0]} AS component, {SQL_COMP[1]} AS operation, "
               f"{SQL_COMP[2]} AS correlation_id, {SQL_MSG} AS message")
_MAIN = "FROM log_lines WHERE suffix(file_path, 'sync_audit.log')"
_CUTOFF = "TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 24 HOUR"
_EVENTS = (f"(SELECT file_path, line_no, {_SQL_FIELDS} FROM log_lines WHERE suffix(file_path, 'sync_errors.log')) e "
           f"WHERE level IN ('ERROR', 'CRITICAL') AND (timestamp IS NULL OR timestamp >= {_CUTOFF})")
_P = r"'Progress: ([0-9.]+)% \| Records: ([0-9,]+) \| Rate: ([0-9.]+)/sec'"

LOG_PARSE_SQL = (f"SELECT file_path, line_no, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS raw_line, "
                 f"{_SQL_FIELDS} FROM log_lines")

PROGRESS_SAMPLES_SQL = f"""
SELECT file_path, line_no, {SQL_TS} AS timestamp, TRY_CAST(regexp_extract(line, {_P}, 1) AS DOUBLE) AS percent,
       TRY_CAST(replace(regexp_extract(line, {_P}, 2), ',', '') AS BIGINT) AS records,
       TRY_CAST(regexp_extract(line, {_P}, 3) AS DOUBLE) AS rate
{_MAIN} AND regexp_matches(line, {_P})
"""

OPERATION_OUTCOMES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS operation, count(*) FILTER (WHERE o = '{g}') AS success, count(*) FILTER (WHERE o = 'FAILED') AS failed,
       CASE WHEN count(*) FILTER (WHERE o IN ('{g}', 'FAILED')) > 0
            THEN 100.0 * count(*) FILTER (WHERE o = '{g}') / count(*) FILTER (WHERE o IN ('{g}', 'FAILED')) ELSE 0.0 END
       AS success_rate
FROM (SELECT regexp_extract(line, '{pat.replace("+?", "+")}', 1) AS o {_MAIN})"""
    for n, pat, g in OUTCOMES)

BULK_INSERT_EVENTS_SQL = f"""
SELECT file_path, line_no, {SQL_TS} AS timestamp,
       CAST(regexp_extract(line, 'Bulk insert completed successfully: ([0-9]+) records', 1) AS BIGINT) AS record_count
{_MAIN} AND regexp_matches(line, 'Bulk insert completed successfully: ([0-9]+) records')
"""

ERROR_PATTERNS_SQL = f"""
SELECT CASE WHEN contains(lower(line), 'timeout') THEN 'timeout' WHEN contains(lower(line), 'connection') THEN 'connection'
            WHEN contains(lower(line), 'validation') THEN 'validation' WHEN contains(lower(line), 'ipfs') THEN 'ipfs'
            WHEN contains(lower(line), 'database') OR contains(lower(line), 'sql') THEN 'database' ELSE 'other' END
       AS category, count(*) AS count
{_MAIN} AND (contains(line, ' ERROR ') OR contains(line, ' CRITICAL ')) GROUP BY 1
"""

ERRORS_BY_TYPE_SQL = f"""
SELECT CASE WHEN contains(lower(coalesce(message, '')), 'timeout') THEN 'timeout'
            WHEN contains(lower(coalesce(message, '')), 'connection') THEN 'connection'
            WHEN contains(lower(coalesce(message, '')), 'permission') OR contains(lower(coalesce(message, '')), 'access')
            THEN 'permission'
            WHEN contains(lower(coalesce(message, '')), 'validation') THEN 'validation' ELSE 'other' END AS error_type,
       count(*) AS count
FROM {_EVENTS} GROUP BY 1
"""

ERRORS_BY_COMPONENT_SQL = f"""
SELECT component, count(*) AS count FROM {_EVENTS} GROUP BY component
ORDER BY count DESC, component ASC NULLS LAST LIMIT 5
"""

TOP_ERROR_MESSAGES_SQL = f"SELECT left(message, 100) AS message_prefix, count(*) AS count FROM {_EVENTS} GROUP BY 1"

CORRELATION_CHAINS_SQL = f"""
SELECT correlation_id, count(*) AS error_count, arg_min(file_path || ':' || line_no, (file_path, line_no)) AS first_line,
       arg_max(file_path || ':' || line_no, (file_path, line_no)) AS last_line,
       list(message ORDER BY file_path, line_no) AS messages
FROM {_EVENTS} AND correlation_id IS NOT NULL GROUP BY correlation_id
"""

HOURLY_RATES_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour, avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       count(*) AS samples
FROM (SELECT {SQL_TS} AS timestamp, TRY_CAST(regexp_extract(line, {_P}, 3) AS DOUBLE) AS rate
      {_MAIN} AND regexp_matches(line, {_P}))
WHERE timestamp IS NOT NULL GROUP BY 1
"""

LOG_HEALTH_REPORT_SQL = f"""
WITH p AS (SELECT file_path, line_no, TRY_CAST(replace(regexp_extract(line, {_P}, 2), ',', '') AS BIGINT) AS records,
                  TRY_CAST(regexp_extract(line, {_P}, 3) AS DOUBLE) AS rate {_MAIN} AND regexp_matches(line, {_P})),
pa AS (SELECT coalesce(max(records), 0) AS total_records, arg_max(rate, (file_path, line_no)) AS last_rate,
              avg(rate) AS mean_rate FROM p),
o AS (SELECT regexp_extract(line, 'IPFS FETCH for token [^:]+: (SUCCESS|FAILED)', 1) AS i,
             regexp_extract(line, 'Database [^:]+: (SUCCESS|FAILED)', 1) AS s,
             contains(line, 'Bulk insert completed successfully:') AS b {_MAIN}),
oa AS (SELECT CASE WHEN count(*) FILTER (WHERE i <> '') > 0 THEN 100.0 * count(*) FILTER (WHERE i = 'SUCCESS')
                   / count(*) FILTER (WHERE i <> '') ELSE 0.0 END AS ipfs_rate,
              CASE WHEN count(*) FILTER (WHERE s <> '') > 0 THEN 100.0 * count(*) FILTER (WHERE s = 'SUCCESS')
                   / count(*) FILTER (WHERE s <> '') ELSE 0.0 END AS sql_rate,
              count(*) FILTER (WHERE b) AS bulk_inserts FROM o),
ea AS (SELECT count(*) AS errors, count(*) FILTER (WHERE contains(lower(message), 'timeout')) AS timeouts FROM {_EVENTS})
SELECT total_records, last_rate, mean_rate, ipfs_rate, sql_rate, bulk_inserts, errors, timeouts,
       100.0 * errors / greatest(total_records, 1) AS error_rate, ipfs_rate < 90 AS low_fetch, sql_rate < 95 AS sql_problem,
       timeouts > 0.3 * errors AS many_timeouts, bulk_inserts = 0 AND total_records > 10000 AS no_bulk
FROM pa, oa, ea
"""

LATEST_STATUS_SQL = f"""
WITH m AS (SELECT file_path, line_no, line, {SQL_TS} AS ts,
                  regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS machine {_MAIN})
SELECT machine, CAST(ts AS DATE) AS day,
       arg_max(line, (line_no, file_path)) FILTER (WHERE contains(line, 'Progress:')) AS last_progress,
       arg_max(array_to_string(string_split(line, ' ')[1:2], ' '), (line_no, file_path))
           FILTER (WHERE contains(line, 'Started sync session')) AS session_started,
       count(*) FILTER (WHERE regexp_matches(line, 'Database.*processing completed')) AS databases_completed,
       nullif(arg_max(regexp_extract(line, '([0-9]+\\.[0-9]+/sec)', 1), (line_no, file_path))
           FILTER (WHERE contains(line, 'Rate:')), '') AS latest_rate
FROM m WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ERROR_SIGNATURES_SQL = """
WITH e AS (SELECT * FROM log_lines WHERE suffix(file_path, 'sync_errors.log')),
t AS (SELECT file_path, list(line ORDER BY line_no) AS last_lines FROM (
        SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) <= 5) GROUP BY 1),
s AS (SELECT file_path, regexp_extract(line, 'ERROR.*:', 0) AS pattern, count(*) AS count FROM e
      WHERE regexp_extract(line, 'ERROR.*:', 0) <> '' GROUP BY 1, 2),
b AS (SELECT file_path, list(struct_pack(pattern := pattern, count := count) ORDER BY count DESC, pattern DESC) AS top_patterns
      FROM (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY count DESC, pattern DESC) <= 3)
      GROUP BY 1)
SELECT c.file_path, c.line_count, t.last_lines, coalesce(b.top_patterns, []) AS top_patterns
FROM (SELECT file_path, count(*) AS line_count FROM e GROUP BY 1) c LEFT JOIN t USING (file_path) LEFT JOIN b USING (file_path)
"""

RECENT_ACTIVITY_SQL = f"""
SELECT file_path, line_no, line FROM (
  SELECT * FROM (SELECT * {_MAIN} QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) <= 50)
  WHERE regexp_matches(line, '(Progress:|COMPLETED|ERROR|Database.*completed|Started|IPFS)')
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) <= 10)
"""

ERROR_TIMELINE_SQL = f"""
WITH p AS (SELECT file_path, line_no, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS raw_line, {_SQL_FIELDS}
           FROM log_lines WHERE suffix(file_path, 'sync_errors.log')),
k AS (SELECT *, level IN ('ERROR', 'CRITICAL') AS ev FROM p WHERE NOT coalesce(timestamp < {_CUTOFF}, false)),
n AS (SELECT *, sum(CASE WHEN ev THEN 1 ELSE 0 END) OVER (PARTITION BY file_path ORDER BY line_no) AS eid FROM k),
t AS (SELECT file_path, eid, string_agg(raw_line, chr(10) ORDER BY line_no) AS stack_trace FROM n
      WHERE NOT coalesce(ev, false) AND eid > 0 AND contains(raw_line, 'Stack Trace:') GROUP BY 1, 2)
SELECT n.file_path, n.line_no, timestamp, level, component, operation, correlation_id, message,
       coalesce(t.stack_trace, '') AS stack_trace
FROM n LEFT JOIN t USING (file_path, eid) WHERE coalesce(ev, false)
"""
