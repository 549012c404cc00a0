"""The text jobs over the tables of one folder; each returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.decontamination import benchmark_matches
from callwise.llm.lexical_search import ranked_search
from callwise.llm.license_rules import KINDS, scan_licenses
from callwise.llm.line_rules import clean_documents
from callwise.llm.quality_model import fit_quality_model, score_quality
from callwise.llm.repeated_passages import remove_repeated_passages
from callwise.llm.sentencepiece_stream import encode_texts, load_vocabulary
from callwise.llm.simhash import near_duplicate_groups
from callwise.llm.spectral_whitening import fit_whitening, identity_error
from callwise.llm.toxicity import fit_toxicity_model
from callwise.llm.warc import read_archives, write_archives
from callwise.session import read_table

#: Rows with this condition are kept out of every fit, to measure on.
HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic; learnt from the labels outside
    the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_toxicity_model(docs, labels.where(f"NOT ({HELD_OUT})"), "doc_id", "text", "toxic")
    return _judged(model.score(docs, ["doc_id"], "text"), 0.5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is of good quality; learnt from the labels
    outside the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_quality_model(docs, labels.where(f"NOT ({HELD_OUT})"), "doc_id", "text", "quality")
    return _judged(score_quality(model, docs, ["doc_id"], "text"), 0.3)


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def line_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of each document's words and lines, and whether it is kept."""
    return clean_documents(read_table(spark, sf_dir, "documents"), ["doc_id"], "text", with_text=False)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), "doc_id", "text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark item, and those items."""
    found = benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                              ["doc_id"], "text", "item_id", "text")
    items = "array_sort(array_distinct(matches.match_items))"
    return found.selectExpr("doc_id", "n_words", "n_hit", f"bigint(size({items})) AS n_items",
                            f"sha2(array_join({items}, ','), 256) AS items_sha256", "n_hit > 0 AS contaminated")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that also
    stand elsewhere."""
    cut = remove_repeated_passages(read_table(spark, sf_dir, "documents"), ["doc_id"], "doc_id", "text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives back
    its text exactly."""
    return encode_texts(read_table(spark, sf_dir, "documents"), ["doc_id"], "text", load_vocabulary())


def web_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list their records."""
    pages = read_table(spark, sf_dir, "pages")
    records = read_archives(spark, write_archives(pages, "page_id", "url", "html"))
    page = "bigint(nullif(regexp_extract({}, '^<urn:page:(.*)>$', 1), ''))"
    return records.selectExpr(
        f"{page.format('record_id')} AS page_id", "payload_bytes", "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type", f"{page.format('refers_to')} AS refers_to",
        "record_type = 'revisit' OR concat('sha256:', sha2(payload, 256)) = payload_digest AS intact")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by its words."""
    return ranked_search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                         "doc_id", "text", "item_id", "text")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings along their 32 widest components, each scaled to variance one.

    Entries are counted in steps of 1/64, so that sums are exact.  Vectors with
    null or non-finite entries are left out.
    """
    steps = "transform(embedding, c -> bigint(floor(64 * double(c))) + 1000000)"
    usable = "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))"
    vectors = read_table(spark, sf_dir, "embeddings").where(usable).selectExpr("vec_id", f"{steps} AS steps")
    model = fit_whitening(vectors, "steps", 32)
    error = identity_error(model, vectors, "steps")
    sums = F.array(*map(F.lit, model.sums)).cast("array<bigint>")
    apart = F.aggregate(F.zip_with("steps", sums, lambda x, s: model.n * x - s), F.lit(0).cast("bigint"), lambda a, d: a + d * d)
    white = model.apply(vectors.select("vec_id", apart.alias("deviation"), "steps"), ["vec_id", "deviation"], "steps")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error")))


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document names a license, and which ones its notices point to."""
    found = scan_licenses(read_table(spark, sf_dir, "documents"), ["doc_id"], "text")
    phrases = "filter(arrays_zip(places, labels, kinds), f -> f.kinds = 'phrase')"
    sure = F.create_map(*(F.lit(x) for kind in {**KINDS, "phrase": 0.5}.items() for x in kind))
    names = "array_join(array_sort(array_distinct({})), ',')"
    return found.withColumn("phrases", F.expr(phrases)).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.places").alias("first_word"), F.array_max("phrases.places").alias("last_word"),
        F.expr(names.format("phrases.labels")).alias("base_labels"), F.expr(names.format("labels")).alias("labels"),
        F.coalesce(F.array_max(F.transform("kinds", lambda k: sure[k])), F.lit(0.0)).alias("score"))
