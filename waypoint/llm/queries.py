"""Each operator applied to the tables of a folder, with production parameters.

Every function takes (spark, folder) and returns one row per input row of its
table (per kept conversation for `training_chats`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.llm import (
    alignment,
    bpe,
    chat_snapshots,
    divergence,
    imatch,
    language_id,
    mixing,
    neighbours,
    phrases,
    quality_model,
    repeats,
    secret_scan,
    simhash,
    url_globs,
)
from waypoint.sources.tables import read_input, stored


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer log continues, as one training text."""
    return chat_snapshots.format_chats(read_input(spark, folder, "conversations"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the site rules and blocked addresses let through."""
    return url_globs.judge_urls(read_input(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict", "glob")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with how well they hold when half of a text is replaced.

    The replaced half comes from the next document in descending order of ids,
    whose own fingerprint shows how alike unrelated texts look. Rows that share
    an id, or have none, are documents of their own, in the order of their place in the files.
    """
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    docs = read_input(spark, folder, "documents").select(F.struct("doc_id", *place).alias("doc_id"), "text")
    lexicon = imatch.lexicon(docs)
    order = neighbours.next_ids(docs)
    edited = neighbours.edited_texts(docs, order)
    own = stored(imatch.fingerprints(docs.select(F.col("doc_id").alias("id"), "text"), lexicon), "fingerprints")
    # The hash travels with the id, so that each edited text is made once.
    hashed = F.struct("doc_id", F.sha2("text", 256).alias("edited_sha256")).alias("id")
    of_edited = imatch.fingerprints(edited.select(hashed, "text"), lexicon)
    return (
        order.join(own.withColumnRenamed("id", "doc_id"), "doc_id")
        .join(of_edited.select("id.*", F.col("fingerprint").alias("edited_fingerprint")), "doc_id")
        .join(own.select(F.col("id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")), "next_id")
        .select(
            "doc_id.doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            imatch.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            imatch.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and which documents they keep."""
    judged = divergence.judge(read_input(spark, folder, "documents")).select("doc.doc_id", "judged.*")
    distances = ["character_distance", "word_distance"]
    return judged.select(*[c for c in judged.columns if c not in distances], *distances)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    tokenizer = bpe.Tokenizer(spark)
    tokens = read_input(spark, folder, "documents").select("doc_id", tokenizer.encode("text").alias("ids"))
    return tokens.select("doc_id", "ids", tokenizer.decode("ids").alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(read_input(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials; counts and a digest for the three basic kinds, spans for all."""
    base = secret_scan.BASE_RULES
    found = secret_scan.scan(read_input(spark, folder, "documents"))
    of_kind = lambda rule: F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")
    basic = F.filter("spans", lambda s: s["order"] < len(base))
    return found.select("doc_id", *map(of_kind, base), F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a third of the documents is held out from fitting."""
    measured = stored(quality_model.measure(read_input(spark, folder, "documents")), "document-statistics")
    measured = measured.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    labels = read_input(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(measured.filter(~F.col("held_out")).join(labels, "doc_id"))
    scored = quality_model.with_score(measured, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix_sizes(read_input(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language each document is written in; a fifth of the documents is held out from fitting."""
    docs = read_input(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    code = language_id.fit(docs.filter(~held_out))
    return language_id.predict(docs, code).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary overlap in each document."""
    found = alignment.align(read_input(spark, folder, "documents"), hashed=True)
    return found.select("doc_id", *alignment.COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages of 200 bytes or more that also occur elsewhere, and a digest of the rest."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = read_input(spark, folder, "documents").select("doc_id", "text", place.alias("key"))
    return repeats.without_repeats(docs).select(
        "doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", F.sha2("left.kept", 256).alias("kept_sha256")
    )


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    found = phrases.best(phrases.mine(read_input(spark, folder, "documents")), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
