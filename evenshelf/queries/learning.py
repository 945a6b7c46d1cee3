"""Similarity, clustering, classification and topic modelling reports based on book terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from evenshelf.models import neighbours
from evenshelf.models.clusters import cluster_vectors
from evenshelf.models.shelver import Shelver
from evenshelf.models.topics import fit_topics
from evenshelf.operators.tfidf import Vocabulary, tf_idf
from evenshelf.operators.vectors import build_unit_vectors
from evenshelf.queries import inputs
from evenshelf.scratch import new_scratch_path
from evenshelf.sources.tables import read_table, save

NUM_CLUSTERS = 16


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of each book."""
    books = read_table(spark, data_dir, "shelf_texts").select("entry_id", "book_id")
    term_counts = inputs.bags(spark, data_dir)
    vocabulary = Vocabulary.of(term_counts).numbered()
    vectors = build_unit_vectors(
        tf_idf(term_counts, "entry_id", vocabulary=vocabulary), "entry_id"
    )
    return neighbours.find_similar_books(
        vectors.join(books, "entry_id"), vocabulary=vocabulary
    )


def cluster_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books into 16 proposed shelves by TF-IDF similarity and save the centroids."""
    assignments, centroids = cluster_vectors(
        _build_tfidf_vectors(spark, data_dir), "entry_id", NUM_CLUSTERS
    )
    save(centroids, new_scratch_path(spark, "centres"))
    return assignments


def suggest_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classifier on books loaded before the cutoff; predict shelves for the rest.

    ``is_right`` indicates whether the prediction matches the book's actual shelf.
    """
    texts = inputs.texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    model_dir = new_scratch_path(spark, "shelver")
    Shelver.fit(texts.where(inputs.is_training_text()), stop_words).save(model_dir)
    test_texts = texts.where(~inputs.is_training_text()).select(
        "entry_id", "shelf_url", "body"
    )
    predictions = Shelver.load(spark, model_dir).suggest(test_texts, stop_words)
    return predictions.withColumn(
        "is_right", col("suggested_shelf").eqNullSafe(col("shelf_url"))
    )


def shelf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelf's topic distribution with the top terms of each topic."""
    topics = fit_topics(
        inputs.texts(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    top_terms = get(lit(topics.leading_terms).cast("array<array<string>>"), "topic")
    return topics.mixes.withColumn("leading_terms", top_terms)


def _build_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unit_vectors(
        tf_idf(inputs.bags(spark, data_dir), "entry_id"), "entry_id"
    )
