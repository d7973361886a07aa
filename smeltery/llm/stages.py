"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Filter stages
preserve the input schema and leave the retained rows unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm import (
    language_id,
    merge_dropout,
    near_duplicates,
    packing,
    quality_rules,
)

# Low enough to accept an evenly bilingual text, but high enough to reject a mix of many languages.
MIN_LANGUAGE_SHARE = 0.4


def keep_good_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that violate a quality rule, including null and empty ones. Duplicate rows get the same result."""
    return docs.filter(quality_rules.assess_quality("text").kept)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or in which no language accounts for at least 40% of the words.

    The tagger is trained on rows with a ``lang`` label and applied to all rows. If no row is labelled,
    all rows are kept. Duplicate rows get the same result.
    """
    tagger = language_id.train_tagger(docs)
    return (
        docs.filter(tagger.identify("text").score >= MIN_LANGUAGE_SHARE)
        if tagger.languages
        else docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group. Deduplicate identical rows and drop rows with a null ID."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each document's tokens plus an EOS token into sequences. A null or empty text yields only the EOS token."""
    n_tokens = merge_dropout.token_count("text", merge_dropout.load_vocabulary()) + 1
    return packing.pack(docs.select("doc_id", n_tokens.alias("n_tokens")))
