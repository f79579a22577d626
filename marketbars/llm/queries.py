"""Jobs over landed corpus tables, each a function of ``(spark, tables_dir)``.

They apply the operators of this package with production settings to whole tables and
reduce their output to counts, digests and verdicts for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.byte_pairs import encode_texts, vocabulary
from marketbars.llm.line_rules import clean_lines
from marketbars.llm.language_model import score_corpus
from marketbars.llm.manifest import row_digest, with_proofs
from marketbars.llm.mixing import SAMPLE_RATE, with_mix
from marketbars.llm.packing import english_vocabulary, pack_documents
from marketbars.llm.repeated_passages import drop_repeated_passages
from marketbars.llm.secret_scan import find_secrets
from marketbars.llm.similar_documents import group_similar
from marketbars.llm.similar_lines import drop_repeated_lines
from marketbars.llm.similar_vectors import link_vectors
from marketbars.llm.toxicity import fit_toxicity, score_toxicity
from marketbars.llm.whitening import fit_whitening, whiten


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """A stable split of documents: the checksum of the id's decimal digits, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents survive line-first cleaning, with the measures behind each verdict."""
    return clean_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_failed_lines", "lost_chars"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in each document, with digests to compare scans by."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its token ids and of the bytes they decode to."""
    encoded = encode_texts(table(spark, tables_dir, "documents"), vocabulary())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity probability for each document, learned from two thirds of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= 0.7).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: runs of four words, similarity of 0.85 or more."""
    return group_similar(table(spark, tables_dir, "documents"), size=4, percent=85)


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that has lines of its own left once similar later lines are gone, with what is left of it."""
    return drop_repeated_lines(table(spark, tables_dir, "documents"), size=1).select("doc_id", "text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each document in a mix of sources, languages and topics, and whether it was drawn."""
    return with_mix(table(spark, tables_dir, "documents"), rate=SAMPLE_RATE).select("doc_id", "source", "lang", "_mix.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes because an earlier one has the same 13 words in a row, and a digest of the rest."""
    left = drop_repeated_passages(table(spark, tables_dir, "documents"), size=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a model of three-word runs finds each document; a seventh of them is held out from learning."""
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(False))
    scores = score_corpus(table(spark, tables_dir, "documents"), train=~held_out, order=3)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return link_vectors(table(spark, tables_dir, "embeddings"), least=0.93)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, stands in training sequences of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), english_vocabulary())


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof of membership, and whether it holds for what is found now.

    To show that changes are noticed, half of the documents are checked without their line breaks.
    """
    docs = table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = F.when(id_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("part"), row_digest([*fields, F.col("text")]).alias("leaf"), row_digest([*fields, found]).alias("claimed"))
    return with_proofs(leaves).withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading components of each embedding, whitened, with how well the fit holds."""
    vectors = table(spark, tables_dir, "embeddings")
    fits = fit_whitening(vectors)
    error = max((fit.error for fit in fits.values()), default=0.0)
    return whiten(vectors, fits).withColumns({"deviation": F.col("deviation").cast("long"), "identity_error": F.lit(error)})
