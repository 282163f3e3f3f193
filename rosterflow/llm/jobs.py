"""Jobs that run the corpus operators on a directory of tables, using the pipeline's parameters."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.bpe import decode_documents, encode_documents
from rosterflow.llm.decontamination import find_contamination
from rosterflow.llm.exact_dedup import find_exact_duplicates
from rosterflow.llm.html_text import extract_main_text
from rosterflow.llm.importance import rank_by_importance
from rosterflow.llm.line_dedup import LineIndex
from rosterflow.llm.packing import pack_documents
from rosterflow.llm.quality import QualityModel, fit_quality_model, score_quality
from rosterflow.llm.simhash import find_near_duplicates
from rosterflow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from rosterflow.llm.training import held_out
from rosterflow.llm.vocabulary import Vocabulary


class Task(NamedTuple):
    """A binary classification task: its column in ``labels``, its held-out fold and its decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def training_labels(self, spark: SparkSession, source: str) -> DataFrame:
        """Return the labels outside the held-out fold."""
        labels = read_table(spark, source, "labels").selectExpr(
            "doc_id", f"{self.label} AS label"
        )
        return labels.filter(~held_out(self.folds, self.held_out_fold))

    def predictions(self, scored: DataFrame) -> DataFrame:
        """Return each document's score, predicted label and held-out flag."""
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id",
            held_out(self.folds, self.held_out_fold).alias("held_out"),
            "score",
            predicted,
        )


QUALITY = Task("quality", folds=4, held_out_fold=2, threshold=0.7)
TOXICITY = Task("toxic", folds=5, held_out_fold=0, threshold=0.5)


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read ``<name>.parquet`` from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``source``."""
    return fit_quality_model(
        read_table(spark, source), QUALITY.training_labels(spark, source)
    )


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Fit the toxicity grammar's lexicon on the labelled documents in ``source``."""
    return fit_toxicity_model(
        read_table(spark, source), TOXICITY.training_labels(spark, source)
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    return QUALITY.predictions(
        score_quality(read_table(spark, source), quality_model(spark, source))
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return TOXICITY.predictions(
        score_toxicity(read_table(spark, source), toxicity_model(spark, source))
    )


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a hash of the remaining text."""
    docs = read_table(spark, source)
    cleaned = LineIndex.empty(spark, min_chars=20, min_docs=3).insert(docs).dedup(docs)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return find_near_duplicates(
        read_table(spark, source), shingle_words=3, max_distance=2
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document for its text, with the number of copies."""
    return find_exact_duplicates(read_table(spark, source))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, source, "pages"))


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    vocabulary = Vocabulary.load()
    encoded = encode_documents(read_table(spark, source), vocabulary).selectExpr(
        "*", "sha2(ids, 256) AS ids_sha256"
    )
    decoded = decode_documents(
        encoded, vocabulary, keep=["doc_id", "n_tokens", "ids_sha256"]
    )
    return decoded.selectExpr("* EXCEPT (text)", "sha2(text, 256) AS decoded_sha256")


def piece_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(docs, Vocabulary.load(), window=1024, end_id=0)
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the packing manifest for all documents, with each sequence matching the corpus's source distribution."""
    return piece_manifest(read_table(spark, source))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a hash of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, source), read_table(spark, source, "benchmark"), window=10
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def importance_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank in the 5% sample."""
    docs = read_table(spark, source)
    target = read_table(spark, source, "benchmark")
    return rank_by_importance(docs, target, percent=5, min_words=20, seed=42).drop(
        "n_words"
    )
