"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept; ``folder`` also holds the tables ``labels`` and ``benchmark``.  ``run``
writes every stage's result as Parquet, so a lost executor or a restart never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import decontamination, near_duplicates, packing, pii, quality
from vitals.llm.tables import prepare, text_table
from vitals.session import scratch_path, short_lived_shuffles


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """``docs`` with a key of its own for every row, their texts with that key as doc_id, and the key's name.

    Ids may be missing or repeated.  The keys are stored, so that every later read finds the same ones.
    """
    path, key = scratch_path(spark, "keyed"), "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    docs.withColumn(key, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    keyed = spark.read.parquet(path)
    return keyed, keyed.select(F.col(key).alias("doc_id"), "text"), key


def _picked(keyed: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Rows of ``keyed`` whose key is in ``keys`` (``left_semi``) or is not (``left_anti``).

    The keys are written as bitmaps, with a bit for each row. Spark knows their size then and
    broadcasts them instead of shuffling the texts, up to about 80 million rows at its default limit.
    """
    path, number = scratch_path(keys.sparkSession, "keys"), F.col(key) + 1
    bits = keys.select(F.bitmap_bucket_number(number).alias("block"), F.bitmap_bit_position(number).alias("bit")).repartition("block")
    bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).write.parquet(path)
    marks = keys.sparkSession.read.schema("block long, bits binary").parquet(path)
    number = keyed[key] + 1
    bit = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(marks["bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = (F.bitmap_bucket_number(number) == marks["block"]) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return keyed.join(marks, marked, how)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are judged as texts without words."""
    prepare(spark)
    model = quality.fit_quality(docs, text_table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(model) >= quality.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id, or any where none has an id."""
    prepare(spark)
    keyed, texts, key = _keyed(spark, docs)
    groups = near_duplicates.near_duplicates(texts).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = keyed.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first.alias(key))
    with short_lived_shuffles(spark):
        return _picked(keyed, kept.select(key), key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    benchmark = text_table(spark, folder, "benchmark")
    keyed, texts, key = _keyed(spark, docs)
    dropped = decontamination.contamination(texts, benchmark).filter("contaminated").select(F.col("doc_id").alias(key))
    return _picked(keyed, dropped, key, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null and empty texts stay as they are."""
    prepare(spark)
    return pii.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences; a null or empty text is one piece, its end token."""
    prepare(spark)
    return packing.pack(packing.pieces(docs, packing.read_ranks())).drop("ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; results go to a new folder beside the checkpoints."""
    docs = text_table(spark, folder, "documents")
    out = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
