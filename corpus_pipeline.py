"""Cleaning and packing a text corpus for language-model training.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
the columns they came with; the last returns packed token sequences. A stage's result
is written and read back before the next one starts, so a lost executor costs at most
the stage at hand.

1. quality          rejects documents graded as junk, by a model fitted on the labels
2. near duplicates  keeps one document of each group of near copies
3. repeats          cuts passages out that occur more than once in what is left
4. benchmarks       rejects documents that hold passages of benchmark items
5. packing          encodes the texts and packs them into sequences of 1024 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.decontamination import find_benchmark_passages, is_contaminated
from cinerank.llm.near_duplicates import keep_one_of_each_group
from cinerank.llm.packing import pack_documents
from cinerank.llm.quality import score_quality, train_quality
from cinerank.llm.queries import read_table
from cinerank.llm.repeated_passages import remove_repeated_passages
from cinerank.llm.tokens import tokenizer_path
from cinerank.session import scratch_dir

# Chance of the best grade below which a document is junk.
LEAST_CHANCE = 0.5
# Bytes from which a repeated string is cut out: a passage of some fifty short words.
REPEAT_BYTES, REPEAT_GRAM = 250, 60
END_OF_TEXT = 50256


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose chance of the best quality grade is at least LEAST_CHANCE; all, if nothing is graded."""
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    chance = F.coalesce(F.try_element_at("tail", F.lit(-1)), F.lit(1.0))
    return score_quality(docs, model).where(chance >= LEAST_CHANCE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once.

    A cut can fall within a character; what is left of it goes too.
    """
    cleaned = remove_repeated_passages(docs, REPEAT_BYTES, REPEAT_GRAM)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cleaned = cleaned.withColumn("text", F.when(F.size("removed") > 0, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("removed") > 0, F.char_length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are passages of benchmark items."""
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~is_contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in sequences of up to 1024; one row per piece."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeats", cut_repeated_passages),
    ("benchmarks", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
