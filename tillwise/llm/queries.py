"""The operators of this package applied to stored tables.

Every function takes ``(spark, folder)`` and returns one result over the
whole ``documents`` or ``embeddings`` table in that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.exact_dedup import find_exact_duplicates
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.markov import score_texts
from tillwise.llm.nearest import nearest_neighbours
from tillwise.llm.packing import pack_documents
from tillwise.llm.piece_codec import encode_texts
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.secret_scan import KINDS, find_secrets, fit_secrets
from tillwise.llm.shingle_join import Likeness, similar_components
from tillwise.llm.target_sampling import resample
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.toxicity import fit_toxicity, score_toxicity
from tillwise.sources.tables import read_table

#: Score from which a text counts as toxic in reports.
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(docs, model, name="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans and the list of all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_secrets(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_components(read_table(spark, folder, "documents"), like=Likeness(width=3, percent=90))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines_dropped", "text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and a checksum of the ids of every document, checked against the original library and by decoding."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), checked="verified")
    size = F.coalesce(F.octet_length("ids") / 4, F.lit(0)).cast("long")
    return encoded.select("doc_id", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "verified")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the vocabulary's best segmentation."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur in an earlier place."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "sentences_removed", "text")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark texts."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by the words of four fifths of the documents."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(read_table(spark, folder, "documents"), ~held)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
