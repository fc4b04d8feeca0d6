"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns its whole table's result. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names, unless ``tokenizer`` gives a path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.llm import (
    chat_tree,
    id_planes,
    language_id,
    licenses,
    near_duplicates,
    packing,
    periodic_runs,
    quality_rules,
    source_mix,
    target_resampling,
    token_counts,
    toxicity,
    vector_search,
)
from aidlake.llm.tokens import read_tokenizer
from aidlake.session import run_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(path: str | None, name: str) -> str:
    return read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], name))


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all documents, which no training may see."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that saw four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents over three-word shingles, similar by 85 percent or more."""
    nodes = near_duplicates.number_rows(_table(spark, data_dir, "documents"))
    return near_duplicates.duplicate_groups(nodes, words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(
        _table(spark, data_dir, "documents"), _tokenizer(tokenizer, "byte_bpe_50k.json"), limit=1024)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    sized = source_mix.number_documents(_table(spark, data_dir, "documents"))
    parts, sources = source_mix.mix(sized)
    taken = parts.groupBy("node").agg(F.sum("words").alias("taken"))
    return (source_mix.with_source(sized.join(taken, "node", "left"), sources)
            .select("doc.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def store_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store all documents' token ids as compressed planes, then read back where each one lies."""
    path = run_dir(spark, "token-planes")
    id_planes.write_ids(_table(spark, data_dir, "documents"), _tokenizer(tokenizer, "word_bpe_49k.json"),
                        path, end_id=2)
    return id_planes.read_ids(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place all documents' tokens in sequences of 4096 tokens."""
    return packing.pack_documents(
        _table(spark, data_dir, "documents"), _tokenizer(tokenizer, "word_bpe_49k.json"), end_id=1,
        capacity=4096).drop("ids")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    at = "licence.starts"
    return licenses.scan(_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "licence.n_words", F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        "licence.base_labels", "licence.labels", "licence.score")


def format_chats(chats: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations as prefix trees of tokens, store them, and read back what each one trains on."""
    path, known = run_dir(chats.sparkSession, "chat-trees"), _tokenizer(tokenizer, "byte_bpe_50k.json")
    # a reader unpacks a whole row group of nested columns at once
    (chat_tree.encode_trees(chat_tree.build_trees(chats), known)
     .write.option("parquet.block.size", 16 << 20).parquet(path))
    return chat_tree.read_chats(chats.sparkSession.read.schema(chat_tree.TOKEN_TREES_DDL).parquet(path), known)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "doc.doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                 "n_repeat_words", "base_failed", "kept")])


def identify_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, learnt from three quarters of the documents that state theirs.

    ``vocabulary`` is the path of a rank file with one base64 piece a line.
    """
    docs = _table(spark, data_dir, "documents")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    unseen = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~unseen(F.col("doc_id"))), language_id.read_pieces(path))
    return language_id.identify(docs, model).select(
        "doc.doc_id", unseen(F.col("doc.doc_id")).alias("held_out"), "language.lang_pred", "language.score")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of its collapsed text."""
    longest = F.array_max(F.transform("periodic.runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("periodic.runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs.mark_runs(docs).withColumn("longest", longest).select(
        "doc.doc_id", F.size("periodic.runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))


def resample_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the 5 percent of documents that look most like the benchmark's texts, with their ranks."""
    return target_resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
