"""The stages in a row. Documents, labels and the benchmark are made up for the test."""

import random

import corpus_pipeline
from vitals.session import scratch_path


def test_each_stage_takes_effect(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choice("aeiklmnorst") for _ in range(r.randrange(2, 9)))
    text = lambda n, end=" ": end.join(word() for _ in range(n))
    item = text(30)
    docs = [(i, text(80) if i % 5 else text(80, "### "), "en", f"s{i}") for i in range(400)]
    labels = [(i, int(i % 5 > 0), 0) for i in range(400)]
    docs += [(1000, docs[1][1] + " more", "en", "near"), (1001, text(40) + " " + item, "en", "benchmark"), (1002, text(50) + " joe@mail.example", "en", "mail")]
    folder = scratch_path(spark, "tables")
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").selectExpr("*", "cast(length(text) as long) n_chars", "1 AS score", "'mine' AS row_key")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, docs = [], frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == frame.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {i for i in range(400) if i % 5}
    assert kept == [good | {1000, 1001, 1002}, good | {1001, 1002}, good | {1002}, good | {1002}]
    assert docs.filter("row_key <> 'mine'").isEmpty()
    assert docs.filter("doc_id = 1002").first().text.endswith(" [EMAIL]")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == good | {1002}


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark):
    r = random.Random(9)
    text = lambda n: " ".join("".join(r.choice("aeiklmnorst") for _ in range(r.randrange(2, 9))) for _ in range(n))
    item, twice, unnamed, clean, other = text(30), text(60), text(60), text(60), text(60)
    leak = lambda: text(40) + " " + item
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda docs: sorted((r.doc_id or 0, r.text) for r in docs.collect())

    copies = [(9, twice), (5, twice), (5, twice), (None, twice), (None, unnamed), (None, unnamed), (9, clean)]
    assert texts(corpus_pipeline.keep_one_of_each(spark, frame(copies), folder)) == sorted([(5, twice), (0, unnamed), (9, clean)])
    leaks = [(None, leak()), (3, leak()), (3, clean), (None, other)]
    assert texts(corpus_pipeline.drop_contaminated(spark, frame(leaks), folder)) == sorted([(3, clean), (0, other)])


def test_texts_are_not_shuffled_to_drop_rows(spark):
    """30,000 keys are longer than the limit for broadcasts set here; their bitmaps are not."""
    folder, name = scratch_path(spark, "tables"), "spark.sql.autoBroadcastJoinThreshold"
    spark.range(0, 30000, 1, 3).selectExpr("id AS row_key", "concat('text ', id) AS text").write.parquet(folder)
    keyed = spark.read.parquet(folder)
    keys = keyed.filter("row_key % 3 > 0 OR row_key = 0").select("row_key")
    before = spark.conf.get(name)
    spark.conf.set(name, "32k")
    try:
        for how, expected in (("left_semi", 20001), ("left_anti", 9999)):
            rows = corpus_pipeline._picked(keyed, keys, "row_key", how)
            got = {r.row_key for r in rows.collect()}
            assert len(got) == expected and all((k % 3 > 0 or k == 0) == (how == "left_semi") for k in got)
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set(name, before)
