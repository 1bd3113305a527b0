"""Pages of a cursor-paged service as tables: which replies count, in which order, and what they bring.

A scan reads one kind of record in one window.  Each of its requests may have
been made several times; each answered one names the cursor of the next.  Pages
are put in order by joins that follow the cursors two, four, eight, ... pages
back, so a scan of any length takes a logarithmic number of rounds, all scans
at once.  A scan that cannot be read to its end fails its whole window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = ("run_id", "subject_id", "window_start", "window_end")
SCAN = (*WINDOW, "endpoint")
#: Times that a request is made at most, and pages that a scan may have.
ATTEMPTS, MOST_PAGES = 7, 200
_BODY = "records array<string>, nextToken string, next_token string, broken string"


def _filled(c: Column) -> Column:
    return F.when(c != "", c)


def answered_pages(replies: DataFrame) -> DataFrame:
    """One row per request of a scan: page_token, status_code, readable, next_page and records (JSON texts).

    The first reply that is not to be retried counts (429 and 5xx are), else
    the last of ``ATTEMPTS``.  A body that is not one whole JSON object is not readable.
    """
    again = (F.col("status_code") == 429) | (F.col("status_code") >= 500)
    order = F.struct(again, F.when(again, -F.col("attempt")).otherwise(F.col("attempt")))
    tried = replies.filter(F.col("attempt") <= ATTEMPTS).groupBy(*SCAN, "page_token").agg(F.min_by(F.struct("status_code", "body"), order).alias("reply"))
    body = F.from_json("reply.body", _BODY, {"columnNameOfCorruptRecord": "broken"})
    pages = tried.select(*SCAN, "page_token", "reply.status_code", F.ltrim("reply.body").startswith("{").alias("object"), body.alias("found"))
    readable = (F.col("status_code") == 200) & F.col("object") & F.col("found").isNotNull() & F.col("found.broken").isNull()
    next_page = F.coalesce(_filled(F.col("found.nextToken")), _filled(F.col("found.next_token")))
    return pages.select(*SCAN, "page_token", "status_code", F.coalesce(readable, F.lit(False)).alias("readable"), next_page.alias("next_page"), "found.records")


def numbered_pages(pages: DataFrame) -> DataFrame:
    """``page_no`` from 1 for every page that the cursors lead to from the first one; others are left out."""
    named = pages.filter("next_page IS NOT NULL").groupBy(*SCAN, F.col("next_page").alias("page_token")).agg(F.min("page_token").alias("back"))
    found = pages.select(*SCAN, "page_token").join(named, [*SCAN, "page_token"], "left")
    found = found.select(*SCAN, "page_token", F.coalesce("back", "page_token").alias("back"), F.col("back").isNotNull().cast("int").alias("steps")).checkpoint()
    for _ in range(math.ceil(math.log2(MOST_PAGES)) + 1):
        if found.filter("back <> ''").isEmpty():
            break
        further = found.select(*SCAN, F.col("page_token").alias("back"), F.col("back").alias("further"), F.col("steps").alias("more"))
        found = found.join(further, [*SCAN, "back"]).select(*SCAN, "page_token", F.col("further").alias("back"), (F.col("steps") + F.col("more")).alias("steps")).checkpoint()
    return pages.join(found.filter("back = ''").select(*SCAN, "page_token", (F.col("steps") + 1).alias("page_no")), [*SCAN, "page_token"])


def failed_scans(replies: DataFrame, pages: DataFrame, numbered: DataFrame) -> DataFrame:
    """Scans that cannot be read to their end, with the status and a reason."""
    last = numbered.select(*SCAN, "page_no", "status_code", "readable", "next_page")
    status = F.when(~F.col("readable"), F.when(F.col("status_code") == 200, "unreadable body").otherwise(F.concat(F.lit("status "), "status_code")))
    bad = last.filter(~F.col("readable") | (F.col("page_no") > MOST_PAGES)).select(*SCAN, "status_code", F.coalesce(status, F.lit(f"more than {MOST_PAGES} pages")).alias("reason"))
    cursors = pages.filter("next_page IS NOT NULL").groupBy(*SCAN, F.col("next_page").alias("page_token")).agg(F.count("*").alias("times"))
    repeated = cursors.filter("times > 1").select(*SCAN, F.lit(200).alias("status_code"), F.lit("repeated cursor").alias("reason"))
    asked = cursors.select(*SCAN, "page_token").union(replies.select(*SCAN, F.lit("").alias("page_token")).distinct())
    silent = asked.join(pages.select(*SCAN, "page_token"), [*SCAN, "page_token"], "left_anti").select(*SCAN, F.lit(0).alias("status_code"), F.lit("no answer").alias("reason"))
    return bad.union(repeated).union(silent).groupBy(*SCAN).agg(F.min(F.struct("status_code", "reason")).alias("fault")).select(*SCAN, "fault.*")


def read_pages(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of all windows that could be read, and the scans that failed the others.

    Records have page_no from 1, pos from 0 across a scan's pages, and record_json; repeats stay.
    """
    pages = answered_pages(replies).checkpoint()
    numbered = numbered_pages(pages).checkpoint()
    failed = failed_scans(replies, pages, numbered).checkpoint()
    whole = numbered.join(failed.select(*WINDOW).distinct(), list(WINDOW), "left_anti").withColumn("records", F.coalesce("records", F.array()))
    earlier = Window.partitionBy(*SCAN).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.withColumn("before", F.coalesce(F.sum(F.size("records")).over(earlier), F.lit(0)))
    records = whole.select(*SCAN, "page_no", "before", F.posexplode("records").alias("at", "record_json"))
    return records.select(*SCAN, "page_no", (F.col("before") + F.col("at")).cast("int").alias("pos"), "record_json"), failed
