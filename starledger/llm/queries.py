"""Entry points that run each operator with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.chat import ChatFormat, audit_chats, format_chats
from starledger.llm.decontamination import flag_contaminated
from starledger.llm.exact_dedup import flag_exact_duplicates
from starledger.llm.jaccard_join import find_similar_groups
from starledger.llm.katz import train_and_score
from starledger.llm.language_id import (
    fit_text_model,
    identify_document_languages,
    identify_page_languages,
)
from starledger.llm.packing import pack_documents
from starledger.llm.partenum import SimilarityConfig
from starledger.llm.pii import PATTERNS, sanitise
from starledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from starledger.llm.token_files import read_token_files, write_token_files
from starledger.llm.tokenizing import Encoder, ids_crc32, resolve_tokenizer_path
from starledger.llm.url_filter import Rule, classify_urls, outcomes_from_labels
from starledger.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document and the size of its exact-duplicate group."""
    return flag_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the document labels, then identify the language of every document and page."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_text_model(docs)
    doc_languages = identify_document_languages(docs, model).drop("text_hash")
    page_languages = identify_page_languages(PAGES.read(spark, data_dir), model)
    return doc_languages.unionByName(page_languages, allowMissingColumns=True)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII counts, PII spans and sanitised text of every document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[key] for key in fields))
        )
        return F.array_join(formatted, ",")

    return sanitise(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "sanitised_text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, verbatim or edited."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def token_file_index(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back to get their offsets and checksums."""
    folder = folder or new_scratch_path(spark, "tokens")
    encoder = Encoder(spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)
    write_token_files(DOCUMENTS.read(spark, data_dir), folder, encoder)
    return _with_checksums(read_token_files(spark, folder), encoder)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rule, or by host reputation derived from labelled texts."""
    pages, docs, labels = (
        table.read(spark, data_dir) for table in (PAGES, DOCUMENTS, LABELS)
    )
    return classify_urls(pages, outcomes_from_labels(pages, docs, labels), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model trained on a 90% split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model, scores = train_and_score(
        DOCUMENTS.read(spark, data_dir), learn_from=~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and training text recovered from the output."""
    chat_format = ChatFormat(resolve_tokenizer_path(BYTE_TOKENIZER))
    return audit_chats(format_chats(turns, chat_format), chat_format)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return packing_layout(DOCUMENTS.read(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return each piece's position and checksum."""
    encoder = Encoder(
        docs.sparkSession, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return _with_checksums(pack_documents(docs, encoder), encoder)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    similarity = SimilarityConfig(shingle_words=4, percent=85)
    return find_similar_groups(DOCUMENTS.read(spark, data_dir), similarity)


def _with_checksums(df: DataFrame, encoder: Encoder) -> DataFrame:
    checksummed = df.withColumn("ids", ids_crc32("ids", encoder.id_bytes))
    return checksummed.withColumnRenamed("ids", "ids_crc32")
