"""Named queries that take `(spark, data_dir)`, run a corpus operator on a full table and summarise its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from larder.llm.bpe import BpeCodec
from larder.llm.exact_dedup import find_exact_duplicates
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.language_id import fit_language_model
from larder.llm.packing import pack_documents
from larder.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from larder.llm.suffix_dedup import remove_repeated_passages
from larder.llm.texts import fold_ascii, text_or_empty
from larder.llm.url_filter import classify_urls
from larder.llm.url_rules import UrlRule
from larder.llm.vector_search import quantize, top_k_search
from larder.llm.vocabulary import ID_TYPE, get_vocabulary_path
from larder.sources.tables import read_table, repartition_small_input, table_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
N_FOLDS = 5
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Hostname keywords that indicate gambling, pharmacy spam or adult content.
BLOCKED_HOST_WORDS = ("casino", "gambling", "pills", "poker", "porn", "viagra", "xxx")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, after quantising with a scale of 256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets in each document: counts by kind, spans, and counts of live and example findings."""
    non_speculative_kinds = [
        pattern.kind for pattern in SECRET_PATTERNS if not pattern.speculative
    ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    findings_df = SecretScanner().findings(read_documents(spark, data_dir))
    return findings_df.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in non_speculative_kinds
        ),
        sha2(format_spans(filter_findings("kind", *non_speculative_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            size(filter_findings("status", status)).cast("long").alias(f"n_{status}")
            for status in ("live", "example")
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's trust and distrust scores."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        URL_RULES,
        blocked_words=BLOCKED_HOST_WORDS,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained copy, duplicate group size and normalised text digest for each document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(fold_ascii(text_or_empty("text")), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out one fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    model = fit_language_model(docs.filter(~held_out))
    return model.predict(
        docs.withColumn("held_out", held_out.eqNullSafe(True)),
        keep=["doc_id", "held_out"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in earlier documents; return per-document removal counts and a digest of the rest."""
    n_kept = octet_length("kept")
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - n_kept).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BpeCodec(spark, get_vocabulary_path(VOCABULARY_FILE))
    encoded = codec.encode(read_documents(spark, data_dir), with_decoded=True)
    return encoded.select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4096-token sequences stratified by source."""
    return training_pieces(read_documents(spark, data_dir)).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents with the standard vocabulary and return each piece's position, token ids and their checksum."""
    pieces = pack_documents(
        docs,
        BpeCodec(docs.sparkSession, get_vocabulary_path(VOCABULARY_FILE)),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across the cores if it is a single small file."""
    return repartition_small_input(
        read_table(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )
