"""From raw documents to a deduplicated, clean and weighted corpus of token ids.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before kept, and the folder of tables; all but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, jobs, language_id, mixing, near_duplicates, token_files
from strata.llm.storage import stored
from strata.operators.joins import bounded_broadcast
from strata.sources.tables import read_table, work_dir

#: Texts of which a language accounts for a smaller share of the character n-grams are in none.
LEAST_LANGUAGE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text, without letters, or in no language that the labelled ones are in.

    If no document has a language, there is none to learn and all are kept.
    """
    learned = jobs.language_filter(docs)
    if not learned.languages:
        return docs
    found = language_id.identify_languages(docs.select(F.struct("*").alias("document"), "text"), learned)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE)).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80% in common.

    Of rows that share an id one stays; rows without an id all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs, work_dir(spark), width=5, percent=80)
    kept = groups.where("kept and doc_id is not null").select("doc_id")
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also with other numbers, names or units."""
    out = work_dir(spark)
    leaks = decontamination.leaked_items(docs, read_table(spark, folder, "benchmark"), out)
    leaked = stored(leaks.select("doc_id").distinct(), f"{out}/leaked")
    return docs.join(bounded_broadcast(leaked), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that domains reach their share of the tokens.

    None of the clean prose goes: where it exceeds its share, it keeps the one
    it has. Rows without an id stay as they are.
    """
    labelled = jobs.labelled_domains(docs, read_table(spark, folder, "labels"))
    tokenizer = jobs.tokenizer_file("word_bpe_49k.json")
    rates = mixing.mixing_rates(docs, labelled, jobs.DOMAIN_WEIGHTS, work_dir(spark), tokenizer_json=tokenizer, whole="prose")
    copies = rates.where("doc_id is not null").groupBy("doc_id").agg(F.first("copies").alias("_copies"))
    drawn = docs.join(copies, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)).cast("int"))))
    return drawn.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token ids and return each document's place and checksum."""
    path = f"{work_dir(spark)}/tokens"
    token_files.write_token_files(docs, path, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next."""
    out = work_dir(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{out}/{name}")
    return docs
