"""Reports over the name-request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.operators import aggregates as A
from nestflow.operators import credits as C
from nestflow.operators.joins import join_split_hot
from nestflow.session import cut_lineage
from nestflow.sources.tables import read_credits, read_name_requests


def group_to_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct names each client has asked for, sorted by code points."""
    req = read_name_requests(spark, tables_dir)
    return A.group_to_set(req, "client_id", "person_name", "names")


def key_value_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's name in its latest request (ties to the greater request id)."""
    req = read_name_requests(spark, tables_dir)
    return A.key_value_table(req, "client_id", "person_name", ["requested_at", "request_id"], "last_name")


def invert_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest-requested name with the clients whose latest request asked for it."""
    return A.invert_index(key_value_table(spark, tables_dir), "client_id", "last_name", "client_ids")


def _known_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exact spellings that ``name_index`` would hold."""
    edges = C.credit_edges(read_credits(spark, tables_dir))
    return (
        edges.where(F.col("person_id").isNotNull() & F.col("person_name").isNotNull())
        .select("person_name")
        .distinct()
    )


def unmatched_name_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose name is null or matches no credited spelling exactly.

    A name asked for by a large share of requests is split off the anti-join
    (see ``operators.joins``), so no single task receives its requests.
    """
    req = read_name_requests(spark, tables_dir).select("request_id", "person_name")
    known = cut_lineage(_known_names(spark, tables_dir))
    return join_split_hot(req, known, "person_name", how="left_anti").select("request_id", "person_name")


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_lookup_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: requests, requests whose name matches a credited spelling, and their share."""
    req = read_name_requests(spark, tables_dir)
    known = cut_lineage(_known_names(spark, tables_dir).withColumn("hit", F.lit(1)))
    asked = req.select("request_id", "person_name", "requested_at")
    flagged = join_split_hot(asked, known, "person_name", how="left").select(
        _utc_day(F.col("requested_at")).alias("day"), F.coalesce("hit", F.lit(0)).alias("hit")
    )
    return (
        flagged.groupBy("day")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("hit").cast("long").alias("matched"))
        .withColumn("hit_rate", F.col("matched") / F.col("requests"))
    )


def client_top_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's most requested non-null name (ties to the smallest name)."""
    req = read_name_requests(spark, tables_dir).where(F.col("person_name").isNotNull())
    counts = req.groupBy("client_id", "person_name").agg(F.count(F.lit(1)).alias("requests"))
    best = F.min_by(F.struct("person_name", "requests"), F.struct(-F.col("requests"), F.col("person_name")))
    return counts.groupBy("client_id").agg(best.alias("b")).select(
        "client_id", F.col("b.person_name").alias("top_name"), F.col("b.requests").alias("requests")
    )


SESSION_GAP_MICROS = 30 * 60 * 1_000_000
BUCKET_MICROS = 3600 * 1_000_000


def sessionize(
    df: DataFrame, key: str, ts: str, tie: str, gap_micros: int = SESSION_GAP_MICROS,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Add ``session_start``: the time of the first row of each row's session.

    Within one ``key``, rows ordered by ``ts`` (then ``tie``) start a new session
    when more than ``gap_micros`` after the previous row.  Windows never span a
    whole key: rows are windowed per (key, time bucket), and the first row of a
    bucket looks back through a per-key table with one row per bucket, so a key
    holding a large share of all rows is still spread over many tasks.
    """
    t = F.unix_micros(ts)
    b = df.withColumn("_t", t).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_micros)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_t", tie)
    b = b.withColumn("_prev", F.lag("_t").over(in_bucket))
    per_bucket = b.groupBy(key, "_bucket").agg(F.max("_t").alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_before", F.lag("_last").over(across))
    b = b.join(per_bucket.select(key, "_bucket", "_before"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    b = b.withColumn("_starts", prev.isNull() | (F.col("_t") - prev > F.lit(gap_micros)))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_start_here", F.max(F.when(F.col("_starts"), F.col("_t"))).over(upto))
    firsts = b.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_starts"), F.col("_t"))).alias("_last_start"))
    carried = F.last("_last_start", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    firsts = firsts.withColumn("_carried", carried)
    b = b.join(firsts.select(key, "_bucket", "_carried"), [key, "_bucket"])
    start = F.coalesce(F.col("_start_here"), F.col("_carried"))
    return b.withColumn("session_start", F.timestamp_micros(start)).drop(
        "_t", "_bucket", "_prev", "_before", "_starts", "_start_here", "_carried"
    )


def request_sessions(spark: SparkSession, tables_dir: str, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Each client's requests cut into sessions where no two neighbours are more than 30 minutes apart."""
    req = read_name_requests(spark, tables_dir)
    sessions = sessionize(req, "client_id", "requested_at", "request_id", gap_micros)
    return sessions.groupBy("client_id", "session_start").agg(
        F.max("requested_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("person_name").alias("names"),
    ).select("client_id", "session_start", "session_end", "requests", "names")


def frequent_requested_names(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Names asked for by at least ``share`` of all requests (null names count in the total).

    Counts are exact: the per-name count is partially aggregated in every task,
    so even a name asked for by a third of all requests costs one small record
    per task in the shuffle.  Only the total request count reaches the driver.
    """
    req = read_name_requests(spark, tables_dir)
    total = req.count()
    counts = req.where(F.col("person_name").isNotNull()).groupBy("person_name").agg(
        F.count(F.lit(1)).cast("double").alias("requests")
    )
    return counts.where(F.col("requests") >= F.lit(share * total))


# Cross-check SQL (DuckDB, over a view named name_requests) for the request reports.
CLIENT_NAME_SETS_SQL = """
SELECT client_id,
       coalesce(list_sort(list(DISTINCT person_name) FILTER (WHERE person_name IS NOT NULL)), []) AS names
FROM name_requests
GROUP BY client_id
"""

CLIENT_LATEST_NAME_SQL = """
SELECT client_id, person_name AS last_name
FROM (
  SELECT client_id, person_name,
         row_number() OVER (PARTITION BY client_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM name_requests
)
WHERE rn = 1
"""

LATEST_NAME_CLIENTS_SQL = """
SELECT last_name, list_sort(list(DISTINCT client_id)) AS client_ids
FROM (""" + CLIENT_LATEST_NAME_SQL + """)
WHERE last_name IS NOT NULL
GROUP BY last_name
"""

CLIENT_TOP_NAMES_SQL = """
SELECT client_id, person_name AS top_name, n AS requests
FROM (
  SELECT client_id, person_name, n,
         row_number() OVER (PARTITION BY client_id ORDER BY n DESC, person_name) AS rn
  FROM (
    SELECT client_id, person_name, count(*) AS n
    FROM name_requests WHERE person_name IS NOT NULL
    GROUP BY client_id, person_name
  )
)
WHERE rn = 1
"""

REQUEST_SESSIONS_SQL = """
WITH ordered AS (
  SELECT *, CASE WHEN requested_at - lag(requested_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM name_requests
  WINDOW w AS (PARTITION BY client_id ORDER BY requested_at, request_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY client_id ORDER BY requested_at, request_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered
)
SELECT client_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS requests, count(DISTINCT person_name) AS names
FROM numbered
GROUP BY client_id, session
"""

FREQUENT_NAMES_SQL = """
SELECT person_name, CAST(count(*) AS DOUBLE) AS requests
FROM name_requests
WHERE person_name IS NOT NULL
GROUP BY person_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM name_requests)
"""
