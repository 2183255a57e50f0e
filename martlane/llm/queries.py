"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every function takes the session and the folder that holds the tables, and
returns one row per document, page or conversation (or per finding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm import (
    bpe,
    decontamination,
    html_text,
    language_id,
    language_model,
    near_duplicates,
    phrases,
    quality,
    quality_classifier,
    repeated_passages,
    toxicity,
    whitening,
)
from martlane.llm.storage import read_table, stored


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judged_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that was found."""
    return decontamination.contained_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def held_out(parts: int) -> Column:
    """True for the documents that no model learns from: one in ``parts``, by a hash of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the languages of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out(5)))
    return language_id.identify(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = html_text.main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by 4-word shingles, and whether it is the one that stands for its group."""
    found = near_duplicates.components(read_table(spark, folder, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what remains without it."""
    cut = repeated_passages.remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    weights = toxicity.fit(docs, labels.where(~held_out(5)))
    scored = toxicity.score(docs, weights)
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model learned from nine tenths of them, beside a unigram baseline."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(~held_out(10)))
    scored = language_model.score(docs, model)
    return scored.select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every usable embedding along the first components of the covariance of all different ones, with the fit's own error."""
    vectors = whitening.whole_vectors(read_table(spark, folder, "embeddings"), keep=("vec_id",))
    model, distinct = whitening.fit(vectors)
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double, exact_deviation decimal(38,0)"
    if model is None:
        return spark.createDataFrame([], names)
    error = whitening.identity_error(distinct, model, components)
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:components]])
    white = whitening.whiten(vectors, model, components).withColumn("_deviation", whitening.deviation("x", model))
    each = white.select("vec_id", "_deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("_at") + 1).cast("int").alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.col("_deviation").try_cast("long").alias("deviation"),  # NULL beyond 64 bits; the exact number is beside it
        "whitened",
        explained[F.col("_at")].alias("explained"),
        F.lit(error).alias("identity_error"),
        F.col("_deviation").alias("exact_deviation"),
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of the labelled ones."""
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    statistics = stored(quality_classifier.document_statistics(read_table(spark, folder, "documents")), "statistics")
    model = quality_classifier.fit(statistics, read_table(spark, folder, "labels").where(~held))
    return quality_classifier.score(statistics, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
