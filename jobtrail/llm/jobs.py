"""Jobs that run the corpus operators on a directory of tables. Each job reports on every row of its input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from jobtrail.llm import credentials, personal_data
from jobtrail.llm.decontamination import find_benchmark_passages
from jobtrail.llm.languages import identify_languages, fit_language_filters
from jobtrail.llm.main_text import extract_main_text
from jobtrail.llm.near_duplicates import find_near_duplicate_groups
from jobtrail.llm.packing import pack_documents
from jobtrail.llm.search import quantize, search_top_k
from jobtrail.llm.span_examples import generate_synthetic_examples
from jobtrail.llm.tables import is_in_fold, read_table, resolve_tokenizer_path
from jobtrail.llm.token_counts import count_tokens, read_vocabulary
from jobtrail.llm.toxicity import (
    DEFAULT_THRESHOLD,
    classify_toxicity,
    fit_toxicity_model,
)
from jobtrail.sources.records import spread

DEFAULT_VOCABULARY_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
# (fold index, number of folds) selecting the documents held out to evaluate each model.
LANGUAGE_TEST_FOLD = 2, 4
TOXICITY_TEST_FOLD = 0, 5


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document, training on those outside the test fold."""
    documents = _read_documents(spark, input_dir)
    held_out = is_in_fold(*LANGUAGE_TEST_FOLD)
    predictions = identify_languages(
        documents, fit_language_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, *, vocabulary: str = DEFAULT_VOCABULARY_FILE
) -> DataFrame:
    """Count the words, greedy wordpiece tokens and out-of-vocabulary words in each document."""
    token_counts = count_tokens(
        _read_documents(spark, input_dir),
        read_vocabulary(resolve_tokenizer_path(vocabulary)),
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def page_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line, along with its length."""
    articles = extract_main_text(
        spread(read_table(spark, input_dir, "pages")), separator=" "
    )
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report all PII spans in each document, plus counts and a digest of the rule-based matches."""
    model = personal_data.fit_span_model(generate_synthetic_examples(spark))
    annotated = personal_data.find_personal_data(
        _read_documents(spark, input_dir), model
    )
    kinds = lit(list(personal_data.KINDS))
    keyed_spans = transform(
        "personal_data",
        lambda span: struct(array_position(kinds, span.kind), span.alias("span")),
    )
    spans = sort_array(keyed_spans)["span"]
    rule_spans = F.filter(spans, lambda span: span.by_rule)
    return annotated.select(
        "doc_id",
        *_build_span_report_columns(spans, rule_spans, personal_data.RULE_KINDS),
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words in each document overlap a benchmark item, plus a digest of the matched item IDs."""
    return find_benchmark_passages(
        _read_documents(spark, input_dir), read_table(spark, input_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report all secrets in each document, plus counts and a digest of the rule-based matches."""
    rule_spans = F.filter("secrets", lambda span: span.kind.isin(*credentials.RULES))
    report_columns = _build_span_report_columns(
        col("secrets"), rule_spans, tuple(credentials.RULES)
    )
    return credentials.find_secrets(_read_documents(spark, input_dir)).select(
        "doc_id", *report_columns
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the toxicity of every document, training on the labels outside the test fold.

    ``predicted`` uses the default threshold of 0.5, while ``rejected`` uses the threshold for the document's language.
    """
    documents = _read_documents(spark, input_dir)
    held_out = is_in_fold(*TOXICITY_TEST_FOLD)
    model = fit_toxicity_model(
        documents, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return classify_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(_read_documents(spark, input_dir))


def packing_manifest(
    spark: SparkSession, input_dir: str, *, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Report where each document chunk is packed in 1024-token sequences, with a checksum instead of its token IDs."""
    return pack_documents(
        _read_documents(spark, input_dir),
        resolve_tokenizer_path(tokenizer),
        keep_ids=False,
    )


def nearest_vectors(
    spark: SparkSession, input_dir: str, *, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbors of each vector whose ID is a multiple of ``query_step``."""
    vectors = read_table(spark, input_dir, "embeddings").withColumn(
        "weights", quantize(col("embedding"))
    )
    return search_top_k(vectors.filter(col("vec_id") % query_step == 0), vectors, k)


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spread(read_table(spark, input_dir, "documents"))


def _build_span_report_columns(
    spans: Column, rule_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_matches, kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
