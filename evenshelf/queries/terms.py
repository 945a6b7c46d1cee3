"""Terms, frequencies and TF-IDF weights of the shelf texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    get,
    lit,
    map_keys,
    map_values,
    size,
)

from evenshelf.functions.text import drop_stop_words, tokenize
from evenshelf.operators import sketches, tfidf
from evenshelf.operators.postings import build_posting_blocks
from evenshelf.queries import inputs
from evenshelf.scratch import materialize, new_scratch_path
from evenshelf.sources import index_store
from evenshelf.sources.inverted_index import write_posting_blocks


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's lowercase tokens, with and without stop words."""
    terms = drop_stop_words(col("tokens"), inputs.stop_words(spark, data_dir))
    tokenized = inputs.texts(spark, data_dir).withColumn(
        "tokens", tokenize(col("body"))
    )
    return tokenized.withColumn("terms", terms).select(
        "entry_id",
        concat_ws(" ", "tokens").alias("tokens"),
        concat_ws(" ", "terms").alias("terms"),
        size("tokens").cast("long").alias("n_tokens"),
        size("terms").cast("long").alias("n_terms"),
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each term in each book."""
    texts = inputs.texts(spark, data_dir).select("entry_id", "body")
    term_counts = tfidf.count_terms(texts, "body", inputs.stop_words(spark, data_dir))
    return tfidf.term_frequency(term_counts)


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary with each term's document frequency and IDF."""
    stop_words = inputs.stop_words(spark, data_dir)
    return tfidf.fit_vocabulary(
        inputs.texts(spark, data_dir), "body", stop_words
    ).with_idf()


def tf_idf_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top TF-IDF terms, with IDF computed over the whole corpus."""
    return tfidf.tf_idf(inputs.bags(spark, data_dir), "entry_id", ranked=True)


def tf_idf_within_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top TF-IDF terms, with IDF computed within its shelf."""
    term_counts = inputs.bags(spark, data_dir, "shelf_url")
    return tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf_url")


def tf_idf_across_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelf's top TF-IDF terms, treating each shelf as one document."""
    texts = inputs.texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    counts = tfidf.count_group_terms(texts, "shelf_url", "body", stop_words)
    return tfidf.tf_idf_across_groups(counts, "shelf_url")


def unit_length_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize each book's corpus TF-IDF vector so that books are comparable."""
    normalized = tfidf.l2_normalize(tf_idf_corpus(spark, data_dir), "entry_id")
    return normalized.select("entry_id", "term", col("weight").alias("unit_weight"))


def weigh_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training set's vocabulary, then reload it to compute TF-IDF for new books."""
    texts = inputs.texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    folder = new_scratch_path(spark, "vocabulary")
    vocabulary = tfidf.fit_vocabulary(
        texts.where(inputs.is_training_text()), "body", stop_words
    )
    index_store.write_vocabulary(vocabulary, folder)

    new_texts = texts.where(~inputs.is_training_text()).select("entry_id", "body")
    term_counts = materialize(tfidf.count_terms(new_texts, "body", stop_words))
    weights = tfidf.apply_tf_idf(
        term_counts, "entry_id", index_store.read_vocabulary(spark, folder)
    )
    return weights.select(
        "entry_id", "term", "weight", (col("df") == 0).alias("unseen")
    )


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the corpus index as posting blocks and return each block's ID range and max weight."""
    blocks = build_posting_blocks(
        tfidf.tf_idf(inputs.bags(spark, data_dir), "entry_id")
    )
    saved_blocks = write_posting_blocks(blocks, new_scratch_path(spark, "postings"))
    return saved_blocks.drop("entry_ids", "weights")


def save_and_reload_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the book index as JSON records, then reload and summarize each record."""
    term_counts = inputs.bags(spark, data_dir, "shelf_url", "title")
    folder = new_scratch_path(spark, "records")
    weights = tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf_url")
    index_store.write_records(term_counts, weights, folder, replace=True)
    abs_weight_sum = aggregate(
        map_values("weights"), lit(0.0), lambda acc, w: acc + F.abs(w)
    )
    return index_store.read_records(spark, folder).select(
        "entry_id",
        "shelf_url",
        "title",
        size("weights").alias("n_terms"),
        get(map_keys("weights"), 0).alias("top_term"),
        abs_weight_sum.alias("abs_weight"),
    )


def approx_shelf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shelf's distinct term count, which drives its memory usage."""
    texts = inputs.texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    return sketches.estimate_vocabulary_sizes(texts, "shelf_url", "body", stop_words)


def approx_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that occur in roughly 10% or more of all books."""
    texts = inputs.texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    return sketches.find_common_terms(
        texts, "body", stop_words, min_share=0.1, max_error=0.01
    )
