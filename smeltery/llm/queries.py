"""Named corpus jobs. Each takes a SparkSession and the directory containing the corpus tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import (
    language_id,
    merge_dropout,
    ppm,
    quality_rules,
    stages,
    toxicity,
)
from smeltery.llm.columns import in_fold
from smeltery.llm.minhash import MinHash
from smeltery.llm.near_duplicates import near_duplicate_groups
from smeltery.llm.tables import read_corpus
from smeltery.llm.top_k import top_inner_products
from smeltery.llm.warc_reader import read_archives
from smeltery.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from smeltery.llm.word_baseline import baseline_scores
from smeltery.operators.joins import lookup
from smeltery.session import run_concurrently, new_work_folder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents with a classifier chain that predicts spam first, then toxicity."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    chain = toxicity.train_chain(docs, labels, ["spam", "toxic"])
    return docs.select("doc_id", chain.probabilities("text").alias("p")).selectExpr(
        "doc_id",
        "p.toxic >= 0.5 AS toxic",
        "p.toxic AS toxic_probability",
        "p.spam AS spam_probability",
    )


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and check that the round trip is lossless."""
    vocabulary = merge_dropout.load_vocabulary()
    docs = read_corpus(spark, data_dir, "documents")
    return docs.withColumn(
        "token_ids", merge_dropout.encode("text", "doc_id", vocabulary, dropout=0.1)
    ).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        merge_dropout.decode("token_ids", vocabulary)
        .eqNullSafe(F.col("text"))
        .alias("lossless"),
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a word-frequency baseline, trained on six of seven folds."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=7, fold=2)
    train_docs = docs.filter(~held_out)
    # Add the text hash to the join key so that rows with null or duplicate IDs still match their own score.
    keyed_docs = docs.withColumn("doc_id", F.struct("doc_id", F.hash("text")))
    baseline, scores = run_concurrently(
        spark,
        lambda: baseline_scores(keyed_docs, train_docs),
        lambda: ppm.score(keyed_docs, ppm.train(train_docs)),
    )
    joined = lookup(baseline, scores.dropDuplicates(["doc_id"]), "doc_id").withColumn(
        "doc_id", F.col("doc_id.doc_id")
    )
    return joined.select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "bits_per_symbol",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% word-bigram similarity and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"),
        MinHash(shingle_words=2, threshold=0.8),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality measures and list the rules it violates."""
    results = read_corpus(spark, data_dir, "documents").select(
        "doc_id", quality_rules.assess_quality("text").alias("verdict")
    )
    base_failed = F.arrays_overlap(
        "verdict.broken_rules", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    measure_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *(f"verdict.measures.{name}" for name in measure_names),
        base_failed.alias("base_failed"),
        "verdict.kept",
        F.array_join("verdict.broken_rules", ",").alias("broken_rules"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th vector, with components quantized in steps of 1/1024."""

    def quantize(component: Column) -> Column:
        return F.when(F.abs(component) < math.inf, F.floor(component * 1024))

    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, skip_own_id=True
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 512 to 8,192 tokens."""
    return stages.pack_sequences(
        spark, read_corpus(spark, data_dir, "documents"), data_dir
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language spans, training on two of three folds."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=3, fold=1)
    prediction = language_id.train_tagger(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) AS n_spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    archive_dir = new_work_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    return read_archives(spark, archive_dir, payloads=False).select(
        headers[PAGE_ID.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
        "error",
    )
