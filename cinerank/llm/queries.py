"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

They run the operators of this package with production settings over whole
tables, and reduce texts, spans and token ids to counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.decontamination import find_benchmark_passages, hit_words, is_contaminated
from cinerank.llm.katz import score_katz, train_katz
from cinerank.llm.middle_filling import digest_and_restore, fill_in_middle
from cinerank.llm.near_duplicates import near_duplicate_groups
from cinerank.llm.neighbours import nearest_neighbours
from cinerank.llm.quality import score_quality, train_quality
from cinerank.llm.ranked_search import build_index, search_index
from cinerank.llm.repeated_passages import remove_repeated_passages
from cinerank.llm.site_templates import extract_main_text
from cinerank.llm.text_tries import mark_exact_duplicates
from cinerank.llm.token_files import read_token_files, write_token_files
from cinerank.llm.tokens import tokenizer_path
from cinerank.llm.toxicity import score_toxicity, train_toxicity
from cinerank.session import scratch_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token-id files and read back; one row per document."""
    path = scratch_dir(spark, "token-ids")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents searched for passages of all benchmark items; one row per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group they belong to at 90 % similarity of three-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(docs, n=3, percent=90).select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once; one row per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["begin"])
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def _fold(n: int):
    """A document's fold among ``n``, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored for toxicity, by a model that never saw a fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(_fold(5) != 0))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
                                              score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their expected quality grade and the chance of the best grade."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select("doc_id", "expected_grade", F.element_at("tail", -1).alias("best_grade_chance"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a backoff model that never saw a seventh of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    model = train_katz(docs.where(~held_out))
    return score_katz(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                          F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the row that stays of those with an equal text."""
    return mark_exact_duplicates(read_table(spark, tables_dir, "documents"))


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle, and restored from that; one row per document."""
    found = digest_and_restore(fill_in_middle(read_table(spark, tables_dir, "documents")))
    return found.withColumnRenamed("n_units", "n")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best of all documents for each benchmark item."""
    path = scratch_dir(spark, "search-index")
    build_index(read_table(spark, tables_dir, "documents"), path)
    return search_index(spark.read.parquet(path), read_table(spark, tables_dir, "benchmark"))
