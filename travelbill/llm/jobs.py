"""Corpus jobs of ``(spark, folder)``: each reads whole tables and returns one result.

They run the operators of this package with production parameters and reduce
texts and ids to counts and digests, so that results of runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travelbill.llm import byte_pairs, main_text, overlap, packing, pii, repeats, token_files, toxicity, urls, vectors
from travelbill.llm.common import stored
from travelbill.llm.near_duplicates import near_duplicate_classes
from travelbill.llm.tokens import tokenizer_path
from travelbill.llm.turns import digests, repair
from travelbill.llm.whitening import fit_whitening, whiten
from travelbill.session import new_run_dir

# Verdicts for hosts and paths of the crawl; the longest rule that fits wins.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
QUERY_EVERY = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return vectors.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), with_ids=False)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = overlap.find_overlaps(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a compressed token file and list what it reads back as."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path, with_ids=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of e-mail addresses, IP addresses, card and phone numbers in each document."""
    found = pii.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind)))
    counts = [of_kind(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed("plain_spans"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


# Labelled documents whose id has this remainder by its CRC-32 are never learnt from.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def toxicity_grammar(spark: SparkSession, folder: str) -> toxicity.Grammar:
    """The grammar learnt from the folder's labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").filter(~held_out())
    return toxicity.learn(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fold."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_grammar(spark, folder))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    found = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates each document belongs to."""
    return near_duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without any passage of 400 bytes that occurs twice."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), keep_first=False)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document, and what they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_pairs.decode_ids(stored(encoded.select("doc_id", "ids"), "byte-pair-ids"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of ``conversations``
    (conv_id); those without any row in ``turns`` have zeros and nothing repaired."""
    summary, repaired = repair(turns)
    found = (
        conversations.select("conv_id").distinct()
        .join(summary, "conv_id", "left").join(digests(repaired), "conv_id", "left")
    )
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")
    )


# Components become whole numbers of this many to one, moved up so that most are positive.
GRID, SHIFT, GRID_LIMIT = 64, 1_000_000, 1 << 60


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 16 whitened components: one row for each."""
    given = table(spark, folder, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = lambda x: F.greatest(F.lit(-GRID_LIMIT), F.least(F.lit(GRID_LIMIT), F.floor(GRID * x.cast("double")))) + SHIFT
    vectors = given.filter(finite).select("vec_id", F.transform("embedding", whole).alias("vector"))
    fitted = fit_whitening(vectors, 16)
    columns = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if fitted is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
