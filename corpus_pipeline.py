"""Turn raw documents into a training corpus, one stored stage after another.

Each stage is a function of (spark, docs, sf_dir) and returns the documents it
keeps, with its decisions carried out; the result is written as Parquet in the
shared checkpoint folder and read again as the input of the next stage.  All
stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.llm.decontamination import benchmark_matches, passage_indexes
from omnilens.llm.jaccard_join import set_keys, similar_groups
from omnilens.llm.mixing import mix
from omnilens.llm.pii import redacted
from omnilens.llm.stored import stored
from omnilens.llm.toxicity import toxicity, train


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model scores below one half."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts.

    Texts are similar from 80 % shared five-word shingles on.  Documents
    without words are alike only in being empty and stay.  Ids need not be
    unique: different texts under one id are judged each for itself, and of
    rows that repeat both id and text one stays.
    """
    groups = similar_groups(docs)
    several = groups.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    shared = stored(several.select(F.col("doc_id").alias("id")), "shared-ids")
    copies = groups.where("not stays").select(F.col("doc_id").alias("id"))
    # The row travels as one column, so its names cannot clash with those of the work.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), F.col("text").alias("body"))
    same_id = F.col("own").eqNullSafe(F.col("id"))
    kept = rows.drop("body").join(stored(copies.union(shared).distinct(), "copies"), same_id, "left_anti")
    if shared.isEmpty():
        return kept.select("row.*")
    # An id does not tell these rows apart, their words do.
    unclear = rows.join(shared, same_id, "left_semi").withColumn("words", set_keys(F.col("body")))
    unclear = stored(unclear, "rows-of-shared-ids")
    staying = groups.where("stays and set_key is not null").select(F.col("doc_id").alias("id"), "set_key").distinct()
    once = unclear.join(staying, same_id & (F.col("words") == F.col("set_key")), "left_semi")
    once = once.dropDuplicates(["own", "words"])
    wordless = unclear.where("words is null")
    return kept.select("row").union(once.select("row")).union(wordless.select("row")).select("row.*")


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no benchmark passage occurs."""
    indexes = passage_indexes(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(benchmark_matches(F.coalesce("text", F.lit("")), indexes)) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the place of every document in the mixed reading order."""
    return mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_copies),
    ("decontamination", remove_leaks),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the mixed, clean corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
