"""Catch-up ingest: from the service's recorded replies into the record store.

Output under ``out``::

    landed/       every fetched record as it was sent, by run, kind and window
    fetch_log/    one row per run, window and kind; a failed window logs all four kinds
    failures/     what failed a window: kind, status and reason
    store/        the record store as a base and changes; a run writes only the keys that it brings
    run_inserts/  per run, how many keys it stored first
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals import KINDS
from vitals.functions.times import parse_utc
from vitals.operators import pages as P
from vitals.operators.records import distinct_landings, recovery_key
from vitals.operators.store import STORE_KEY, payload_json
from vitals.plans.ingest import append_new
from vitals.plans.records import record_store
from vitals.session import ensure_utc, scratch_path
from vitals.sources import changes
from vitals.sources.tables import read_landings, read_page_fetches, read_table

STORED = "endpoint string, subject_id string, record_id string, updated_at timestamp, payload_json string"
#: The order in which fetched records reach the store.
ORDER = ("window_end", "run_id", "window_start", "page_no", "pos")


def sent_record_key() -> Column:
    """The key of a record as sent: its id or, for recovery, what its cycle and sleep give."""
    sent = F.from_json("record_json", "map<string,string>")
    cycle = F.when(F.ltrim(sent["cycle"]).startswith("{"), F.get_json_object(sent["cycle"], "$.id")).otherwise(sent["cycle"])
    cycle = F.coalesce(sent["cycle_id"], sent["cycleId"], cycle, sent["cycle.id"])
    return F.when(F.col("endpoint") == "recovery", recovery_key(cycle, sent["sleep_id"])).otherwise(sent["id"])


def merge_fetched(store: DataFrame, fetched: DataFrame) -> DataFrame:
    """What fetched records do to the store: a row for each of their keys, with outcome and the state afterwards.

    ``fetched`` has the store's columns and ``ORDER``.  A record replaces the
    stored one unless both times are known and it is older.  ``payload_json`` is
    null and the outcome ``kept`` where none did; ``run_id`` brought the key first.
    """
    held = store.select(*STORE_KEY, F.col("updated_at").alias("held_at"), F.lit(True).alias("held"))
    rows = fetched.join(held, list(STORE_KEY), "left")
    earlier = Window.partitionBy(*STORE_KEY).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("held_at", F.max("updated_at").over(earlier))
    taken = F.col("updated_at").isNull() | newest.isNull() | (F.col("updated_at") >= newest)
    order = F.struct(*ORDER)
    merged = rows.withColumn("taken", taken).groupBy(*STORE_KEY).agg(
        F.max("held").alias("held"),
        F.greatest(F.max("held_at"), F.max("updated_at")).alias("updated_at"),
        F.max_by("payload_json", F.when(F.col("taken"), order)).alias("payload_json"),
        F.min_by("run_id", order).alias("run_id"),
    )
    outcome = F.when(F.col("held").isNull(), "inserted").when(F.col("payload_json").isNotNull(), "updated").otherwise("kept")
    return merged.select(*STORE_KEY, outcome.alias("outcome"), "updated_at", "payload_json", "run_id")


def pull_from_source(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fetch every planned window of ``page_replies`` and store its records; returns each fetched key with its outcome.

    The store starts as the landed records leave it.  Run again over the same
    replies, after a stop as well, it inserts nothing that is already there.
    """
    ensure_utc(spark)
    out = out.rstrip("/") if out else scratch_path(spark, "catch-up")
    replies = read_table(spark, folder, "page_replies")
    records, failed = P.read_pages(replies)
    append_new(spark, records, f"{out}/landed", (*P.SCAN, "pos"))
    append_new(spark, failed, f"{out}/failures", P.SCAN)
    kinds = F.explode(F.array(*map(F.lit, KINDS))).alias("endpoint")
    counts = records.groupBy(*P.SCAN).agg(F.count("*").alias("record_count"))
    faults = failed.groupBy(*P.WINDOW).agg(F.min(F.concat_ws(" ", "endpoint", "reason")).alias("error"))
    log = replies.select(*P.WINDOW).distinct().select(*P.WINDOW, kinds).join(counts, list(P.SCAN), "left").join(faults, list(P.WINDOW), "left")
    log = log.select(*P.SCAN, F.col("error").isNull().alias("ok"), F.coalesce("record_count", F.lit(0)).alias("record_count"), "error")
    append_new(spark, log, f"{out}/fetch_log", P.SCAN)

    if changes.is_empty(spark, f"{out}/store"):
        changes.write_table(spark, record_store(spark, folder).select(*STORE_KEY, "updated_at", "payload_json"), f"{out}/store")
    store = changes.read_current(spark, f"{out}/store", STORE_KEY, STORED)
    fetched = records.withColumns({"record_id": sent_record_key(), "updated_at": parse_utc(F.get_json_object("record_json", "$.updated_at"))})
    fetched = fetched.filter("record_id IS NOT NULL").withColumnRenamed("record_json", "payload_json")
    merged = merge_fetched(store, fetched).checkpoint()
    inserts = merged.filter("outcome = 'inserted'").groupBy("run_id").agg(F.count("*").alias("inserted"))
    runs = replies.select("run_id").distinct().join(inserts, "run_id", "left").fillna(0, ["inserted"])
    append_new(spark, runs, f"{out}/run_inserts", ("run_id",))
    changes.write_changes(spark, merged.filter("outcome <> 'kept'").select(*STORE_KEY, "updated_at", "payload_json"), f"{out}/store")
    changes.compact_if_many(spark, f"{out}/store", STORE_KEY, STORED)
    return merged.select("endpoint", "subject_id", "record_id", "outcome", "updated_at", "payload_json")


def scanned_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every record that the request log's successful windows brought, by page.

    A page's last attempt counts.  A window that failed, by a final status other
    than 200 or a cursor that came back, gives no rows; ``failures`` under
    ``out`` names its kind and status.
    """
    out = out.rstrip("/") if out else scratch_path(spark, "scans")
    scan = [c for c in P.SCAN if c != "subject_id"]
    last = F.max_by(F.struct("status_code", "next_token", "batch_id", "page_limit"), F.struct("attempt", "request_id"))
    pages = read_page_fetches(spark, folder).groupBy(*scan, "page_no").agg(last.alias("last")).select(*scan, "page_no", "last.*").checkpoint()
    cursors = pages.filter("next_token <> ''").groupBy(*scan, "next_token").count().filter("count > 1").select(*scan, F.lit(200).alias("status_code"), F.lit("repeated cursor").alias("reason"))
    failed = pages.filter("status_code <> 200").select(*scan, "status_code", F.concat(F.lit("status "), "status_code").alias("reason")).union(cursors)
    failed.write.parquet(f"{out}/failures")
    window = [c for c in scan if c != "endpoint"]
    limit = F.least(F.greatest("page_limit", F.lit(1)), F.lit(25))
    whole = pages.join(spark.read.schema(failed.schema).parquet(f"{out}/failures").select(*window).distinct(), window, "left_anti")
    whole = whole.filter("batch_id IS NOT NULL").withColumn("page_limit", limit)
    landed = [distinct_landings(df).select("batch_id", "pos", payload_json(df).alias("record_json")) for _, df in read_landings(spark, folder).items()]
    rows = landed[0].union(landed[1]).union(landed[2]).union(landed[3])
    return rows.join(whole, "batch_id").filter(F.floor(F.col("pos") / F.col("page_limit")) + 1 == F.col("page_no")).select(*scan, "page_no", "pos", "record_json")
