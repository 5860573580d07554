"""Predefined corpus queries, each taking a Spark session and a data directory.

The classifiers and the language model exclude one fold of the documents from training and flag it
as `held_out`, so each run also shows how well they perform on unseen text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, lit, sha2, size, struct

from codelore.llm import packing, toxicity
from codelore.llm.columns import in_fold
from codelore.llm.embedding_dedup import find_near_duplicate_vectors
from codelore.llm.jaccard_join import find_near_duplicate_groups
from codelore.llm.language import fit_language_profiles
from codelore.llm.line_dedup import dedup_lines
from codelore.llm.mixing import cyclic_weights, sample_mix
from codelore.llm.nearest_neighbours import build_graph_index, search_graph_index
from codelore.llm.spelling import count_words, group_variants, extract_letter_runs
from codelore.llm.suffix_tree import fit_suffix_tree, score_texts
from codelore.llm.token_counts import build_count_trees
from codelore.llm.url_filter import ALLOW, BLOCK, compile_url_filter
from codelore.llm.vocabularies import resolve_vocabulary_path
from codelore.llm.whitening import fit_whitening
from codelore.operators.materialize import stage
from codelore.operators.skew import spread
from codelore.sources.tables import table_path

# (verdict, host, path) rules for filtering crawled pages.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Sampling weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `pages` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector, excluding the vector itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 100 == 0)
    return search_graph_index(build_graph_index(embeddings), queries, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.fit_toxicity(docs, labels).score(docs)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return each page's verdict and matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("verdict", "host", "path")
    return compile_url_filter(rules, pages).judge(pages)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language with profiles trained on four fifths of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    prediction = fit_language_profiles(docs.where(~held_out)).identify("text")
    identified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return identified.select("doc_id", "held_out", "found.*")


def stored_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize documents with token counts and count trees, so edits need little re-encoding."""
    docs = _read_documents(spark, data_dir)
    return stage(build_count_trees(docs, resolve_vocabulary_path(COUNTING_VOCABULARY)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fit on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    tree = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = _read_documents(spark, data_dir)
    pieces = packing.split_documents(docs, resolve_vocabulary_path(PACKING_VOCABULARY))
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, packing.estimate_shard_count(docs))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors by cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix by `SOURCE_WEIGHTS` and return sampled word counts per document."""
    docs = _read_documents(spark, data_dir)
    sampled = sample_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_size = (col("size") * col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "inclusion"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of at least seven letters to its canonical spelling."""
    return group_variants(
        count_words(extract_letter_runs(_read_documents(spark, data_dir)))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and checksum the remaining text."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto the top 32 principal components, scaled to unit variance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings.select(
        "vec_id", fit_whitening(embeddings).whiten().alias("whitened")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")
