"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and writes its own before the next
one starts, so a lost executor repeats a part of one stage only:

1. quality: leaves out texts that fail the text rules or the quality model, and toxic ones;
2. language: leaves out texts in other languages than the corpus's labelled ones;
3. near_duplicates: keeps one document of each SimHash group;
4. repeats: removes passages of 50 bytes and more that an earlier document has;
5. packing: cuts and packs the texts' tokens into sequences of 2048.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.language import fit_languages, keep_known_languages
from msgledger.llm.packing import pack_documents
from msgledger.llm.quality import fit_quality, keep_good_texts
from msgledger.llm.repeats import remove_repeats
from msgledger.llm.simhash import one_of_each
from msgledger.llm.toxicity import fit_toxicity
from msgledger.session import work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    toxicity = fit_toxicity(docs, labels)
    return keep_good_texts(docs, fit_quality(docs, labels), also=toxicity.civil if toxicity else None)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_known_languages(docs, fit_languages(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without repeated passages; a document left without any text stays as an empty one."""
    cut = remove_repeats(docs, keep_rows=True)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [("quality", quality), ("language", language), ("near_duplicates", near_duplicates),
          ("repeats", repeats), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
