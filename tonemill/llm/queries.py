"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import get_output_folder
from tonemill.llm.fingerprints import fingerprint_documents
from tonemill.llm.html_extraction import MainTextExtractor
from tonemill.llm.jaccard_join import JaccardJoin
from tonemill.llm.labelled import in_fold
from tonemill.llm.language_model import BloomLanguageModel
from tonemill.llm.licenses import scan_licenses
from tonemill.llm.mixing import Mixture, mix_sources
from tonemill.llm.neighbours import nearest_neighbours
from tonemill.llm.packing import chunk_documents, pack_documents, pack_pieces
from tonemill.llm.periodic_runs import RunFinder
from tonemill.llm.quality import QualityClassifier
from tonemill.llm.spelling import SpellingGrouper, extract_words
from tonemill.llm.token_files import read_token_files, write_token_files
from tonemill.llm.tokenizing import resolve_tokenizer_path
from tonemill.llm.toxicity import ToxicityClassifier
from tonemill.sources.inputs import repartition_small_scan, get_table_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
# License phrases that the license report counts separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_QUALITY_FOLD = 3, 1
_TOXICITY_FOLD = 4, 2
_LANGUAGE_FOLD = 7, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(folder, name))


def fit_quality_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Fit the quality classifier on the labelled documents, holding out one of three folds."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*_QUALITY_FOLD))
    return QualityClassifier.fit(read_table(spark, folder, "documents"), labels)


def fit_toxicity_classifier(spark: SparkSession, folder: str) -> ToxicityClassifier:
    """Fit the toxicity classifier on the labelled documents, holding out one of four folds."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*_TOXICITY_FOLD))
    return ToxicityClassifier.fit(read_table(spark, folder, "documents"), labels)


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the words in ``docs``, with cyclic source weights 3, 1, 2 and at most two passes each."""
    return mix_sources(docs, weights=[3, 1, 2], volume=1.5, max_passes=2)


def build_training_sequences(docs: DataFrame, copies_apart: bool = False) -> DataFrame:
    """Chunk ``docs``, using end-of-document token id 0, and pack the chunks into 2048-token sequences."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS, copies_apart=copies_apart)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = MainTextExtractor().extract(
        repartition_small_scan(read_table(spark, folder, "pages"), "page_id")
    )
    length = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", length, "n_template_blocks")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, using end-of-document token id 2, and read back an index of the contents."""
    output_dir = get_output_folder(spark, "token_file_index")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=2,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = fit_toxicity_classifier(spark, folder).score(
        _read_documents(spark, folder)
    )
    return _select_predictions(scored, in_fold(*_TOXICITY_FOLD), TOXICITY_THRESHOLD)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all vectors, of each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Merkle tree of each document."""
    return fingerprint_documents(_read_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).groups(
        read_table(spark, folder, "documents"), count_links=False
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained with one of seven folds held out."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", in_fold(*_LANGUAGE_FOLD).alias("held_out"), "text"
    )
    is_training = ~F.col("held_out")
    model = BloomLanguageModel.fit(
        repartition_small_scan(docs, "doc_id").filter(is_training)
    )
    scored = model.score(docs, is_training)
    train_tokens = F.lit(model.estimator.tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture, and its first slot."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return build_training_mixture(repartition_small_scan(docs, "doc_id")).shares(
        with_slots=True
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose."""
    scored = fit_quality_classifier(spark, folder).score(_read_documents(spark, folder))
    return _select_predictions(scored, in_fold(*_QUALITY_FOLD), QUALITY_THRESHOLD)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_training_sequences(_read_documents(spark, folder))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed training sequences with their token ids and document boundaries."""
    return pack_documents(
        _read_documents(spark, folder),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        end_id=0,
    )


def collapsed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic runs of at least 12 words, and its text with the repeats removed."""
    return RunFinder().collapse(_read_documents(spark, folder)).drop("text")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sufficiently long word to the much more frequent word that it is likely a misspelling of."""
    return SpellingGrouper().group(extract_words(_read_documents(spark, folder)))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses, their restrictiveness, and the positions of its ``BASE_PHRASES`` matches."""
    scanned = scan_licenses(_read_documents(spark, folder)).select(
        "doc_id", "license.*"
    )
    with_base = scanned.withColumn(
        "base",
        F.filter("findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return with_base.select(
        "doc_id",
        "n_words",
        F.array_size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels(F.flatten("base.labels")).alias("base_labels"),
        format_labels(F.concat(F.flatten("base.labels"), "labels")).alias("labels"),
        "score",
        "terms",
        "expression",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
