"""vitals: wearable-device records as Spark DataFrame jobs.

Records of four kinds (cycle, recovery, sleep, workout) land repeatedly from a
paged vendor service.  The package keeps the latest version of each record,
builds one row per subject and day, derives rolling baselines, fatigue flags
and weekly reports, and audits the ingest runs that fetched the data.

Every operator is a function from DataFrames to a DataFrame, keyed by
``subject_id`` so that one subject or millions run through the same plan.
"""

KINDS = ("cycle", "recovery", "sleep", "workout")
