"""From raw documents to training ids, stage by stage.

Every stage takes the documents that the one before kept.  Its result is written
as Parquet and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.decontamination import benchmark_matches
from callwise.llm.queries import HELD_OUT
from callwise.llm.repeated_passages import remove_repeated_passages
from callwise.llm.sentencepiece_stream import encode_texts, load_vocabulary
from callwise.llm.simhash import near_duplicate_groups
from callwise.llm.texts import stored
from callwise.llm.toxicity import fit_toxicity_model
from callwise.session import read_table

#: Fifty-one words in a row take more bytes than this in 98 of 100 places of a text.
PASSAGE_BYTES = 240


def _packed(docs: DataFrame) -> DataFrame:
    """Each document as one struct next to its id and text, so that no column
    of it can clash with those an operator adds."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.  Texts without words
    stay, and so do all documents when no label is known."""
    labels = read_table(spark, sf_dir, "labels").where(f"NOT ({HELD_OUT})")
    model = fit_toxicity_model(docs, labels, "doc_id", "text", "toxic")
    return model.score(_packed(docs), ["document"], "text").where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.
    Documents without an id stay.  Rows equal in id and text are one document."""
    copies = near_duplicate_groups(docs, "doc_id", "text").where("component_id <> doc_id").select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    repeated = kept.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return once.union(again).union(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of about fifty words or more that also stand elsewhere.  A
    character that a cut divides goes as a whole.  Every document stays, even when
    nothing is left of its text; null texts stay null.  Where texts share an id, a
    hash of the text tells them apart."""
    unique = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty()
    key = F.col("doc_id") if unique else F.struct("doc_id", F.xxhash64("text").alias("version"))
    places = docs.select(F.struct("*").alias("document"), key.alias("key"), "text")
    cut = remove_repeated_passages(places, ["document"], "key", "text", PASSAGE_BYTES, as_text=True)
    text = F.when(F.col("document.text").isNotNull(), F.col("rest"))
    return cut.select(*(text.alias(c) if c == "text" else F.length(text).cast("bigint").alias(c) if c == "n_chars"
                        else F.col(f"document.`{c}`") for c in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    found = benchmark_matches(_packed(docs), read_table(spark, sf_dir, "benchmark"), ["document"], "text", "item_id", "text")
    return found.where("n_hit = 0").select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    return encode_texts(docs, ["doc_id"], "text", load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("suffix_array_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
