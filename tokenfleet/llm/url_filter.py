"""URL filtering against a list of allowed and blocked hosts and paths, in DataFrame operations alone.

A blocked Bloom filter of the listed canonical URLs (``host/path``) passes possible hits to an exact hash join,
which removes the filter's false positives.  URLs that cannot match never reach the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits that a listed URL sets in its 64-bit block, and the blocks of the largest filter (32 MB).  A longer
# list only makes the filter pass more URLs to the join.
BITS, MAX_BLOCKS = 4, 1 << 22

PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]

# What page_verdicts returns.
PAGE_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, listed) AS (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
rest AS (SELECT row_number() OVER () AS n, page_id,
         CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS r FROM pages),
parts AS (SELECT n, page_id, translate(regexp_extract(r, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
          'abcdefghijklmnopqrstuvwxyz') AS host, regexp_extract(r, '^[^/?#]*([^?#]*)', 1) AS path FROM rest),
hits AS (SELECT n, rule_host || rule_path AS rule, listed, row_number() OVER (PARTITION BY n
         ORDER BY length(rule_host || rule_path) DESC, length(rule_host) DESC) AS best
         FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path))
SELECT page_id, host, path, rule, coalesce(listed, 'allow') AS verdict
FROM parts LEFT JOIN (SELECT * FROM hits WHERE best = 1) USING (n)
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path after it; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of ``key`` in its block: four positions cut from a second hash."""
    second, out = F.xxhash64(key, F.lit(1)), None
    for i in range(BITS):
        position = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        out = bit if out is None else out.bitwiseOR(bit)
    return out


def filter_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row of ``urls`` (a column ``url``, others kept) by ``rules (host, path, verdict)``.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.  Of several
    the longest wins, then the one with the longer host, then the first verdict by name.  Adds ``host``, ``path``,
    ``rule`` (host and path of the winner, else NULL) and ``verdict`` (the winner's, else ``default``).
    A column of ``urls`` with one of those names is replaced.  NULL URLs and URLs without ``://`` have an empty
    host, fit no rule and get ``default``.  Repeated rows are judged alike and all returned; rules with a NULL
    part are left out.  An empty rule list gives every URL the default.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
             .select(F.concat("host", "path").alias("__key"), F.length("host").alias("__host_length"),
                     F.size(F.split("host", r"\.", -1)).alias("labels"), F.length("path").alias("path_length"),
                     "verdict"))
    blocks = 1 << max(6, min(MAX_BLOCKS, rules.count() // 4).bit_length())
    spark = urls.sparkSession
    words = (rules.select(_block(F.col("__key"), blocks).alias("b"), _mask(F.col("__key")).alias("w"))
             .unionByName(spark.range(blocks).select(F.col("id").cast("int").alias("b"), F.lit(0).cast("bigint").alias("w")))
             .groupBy("b").agg(F.bit_or("w").alias("w"))
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("b", "w"))), lambda x: x["w"]).alias("words")))
    # What to cut from a URL to look it up: each pair of host labels and path length that the list has.
    shapes = [(r[0], r[1]) for r in rules.select("labels", "path_length").distinct().sort("labels", "path_length").collect()]

    host, path = host_and_path(F.col("url"))
    parts = urls.withColumns({"host": host, "path": path})
    filled = words.scalar()

    def possible(labels: int, path_length: int) -> Column:
        key = F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, path_length))
        fits = (F.length("path") >= path_length) & (F.size(F.split("host", r"\.", -1)) >= labels)
        return F.when(fits & (F.get(filled, _block(key, blocks)).bitwiseAND(_mask(key)) == _mask(key)), key)

    keys = F.array(*[possible(*shape) for shape in shapes] or [F.lit(None).cast("string")])
    hits = (parts.where(F.col("host") != "").select("host", "path").distinct()
            .withColumn("__key", F.explode(keys)).where(F.col("__key").isNotNull()))
    best = (hits.join(rules, "__key").groupBy("host", "path")
            .agg(F.min(F.struct(-F.length("__key"), -F.col("__host_length"), F.col("verdict").alias("verdict"),
                                F.col("__key").alias("rule"))).alias("__best"))
            .select("host", "path", F.col("__best.rule").alias("rule"), F.col("__best.verdict").alias("__verdict")))
    return (parts.drop("rule", "verdict", "__verdict").join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("__verdict", F.lit(default))).drop("__verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, winning rule and verdict under :data:`PAGE_RULES`."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
