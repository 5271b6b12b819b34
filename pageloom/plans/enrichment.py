"""Jobs that enrich pages with topics, summaries, entities and analyses, using word lists or a model.

Jobs that take a ``model`` default to the service at ``spark.pageloom.model.url``, or to a stub if
that is unset. ``spark.pageloom.model.endpoint`` selects the endpoint, and ``build_configured_client`` reads the
settings for the caller, retries, fallback routes and guardrails.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom import flows, sql_functions
from pageloom.functions import chat
from pageloom.operators import enrichment, model_enrichment, staged_json, star_schema
from pageloom.operators.word_lists import COMPETITOR, ENTITY, TOPIC, WordLists
from pageloom.session import materialize
from pageloom.sources import models, stand_ins
from pageloom.sources.call_logs import (
    ModelClient,
    build_configured_client,
    open_payload_log,
    open_usage_log,
)
from pageloom.sources.models import (
    LiveModel,
    Model,
    get_configured_endpoint,
    get_configured_model,
    resolve_model_or_stub,
)
from pageloom.sources.tables import read_for_parsing, read_table
from pageloom.sources.workspace import Workspace

DEFAULT_ENDPOINT = "enrich-main"
SECTION_LABELS = ("security", "agents", "finance", "adoption")
BUYER_PROMPT = "State the value for a technology buyer: "
INITIAL_TOPICS_TABLE = "starting_topics"

_ENRICHMENT_COLUMNS_SQL = """
    ai_classify(full_text, :topics) AS topic,
    ai_summarize(full_text, 100) AS summary,
    ai_extract(full_text, array('person', 'organization', 'product', 'technology')) AS entities_json"""


def enrich_pages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``web_content_enriched`` with each page's topic, summary, entities and competitors, using word lists.

    ``model_enrich_pages`` writes the same table using a model.
    """
    enriched = enrichment.enrich(
        _read_docs(spark, data_dir),
        _load_word_lists(spark, data_dir, TOPIC, ENTITY, COMPETITOR),
    )
    output_table = (workspace or Workspace.fresh(spark)).overwrite_table(
        enrichment.ENRICHED_TABLE, enriched
    )
    return output_table.select(
        "source_key", "topic", "summary", "entities", "competitors"
    )


def refresh_enriched_pages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Upsert re-extracted pages into the wide and enriched tables, enriching only new or changed pages.

    Missing tables are initialized from ``page_docs``, which is also the baseline for ``action``. A supplied
    or configured model is used instead of the word lists. Invalid writes are quarantined.
    """
    workspace = workspace or Workspace.fresh(spark)
    docs = _read_docs(spark, data_dir)
    if model or get_configured_model(spark):
        enrich = _build_model_enricher(spark, data_dir, workspace, model)
    else:
        enrich = partial(
            enrichment.enrich,
            lists=_load_word_lists(spark, data_dir, TOPIC, ENTITY, COMPETITOR),
        )
    if not (
        workspace.has_table(star_schema.WIDE_TABLE)
        and workspace.has_table(enrichment.ENRICHED_TABLE)
    ):
        flows.write_enriched(docs, workspace, enrich)
    if not workspace.has_table(INITIAL_TOPICS_TABLE):
        topics = workspace.table(enrichment.ENRICHED_TABLE).selectExpr(
            "source_key", "topic AS previous_topic"
        )
        workspace.overwrite_table(INITIAL_TOPICS_TABLE, topics)

    files = read_for_parsing(spark, data_dir, "staged_files")
    workspace.quarantine(
        "staged_files", staged_json.find_corrupt_files(files), "write_id"
    )
    changes = materialize(staged_json.get_latest_documents(files))
    pages = flows.refresh_enriched(changes, workspace, enrich)
    for alias, df in (("old", docs), ("new", changes)):
        digests = star_schema.build_wide_table(df).selectExpr(
            "source_key", f"struct({star_schema.TEXT_DIGEST}) AS {alias}"
        )
        pages = pages.join(digests, "source_key", "left")
    action_expr = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'kept'
        WHEN old = new THEN 'reused'
        ELSE 'redone' END AS action"""
    return pages.join(
        workspace.table(INITIAL_TOPICS_TABLE), "source_key", "left"
    ).selectExpr(
        "source_key",
        action_expr,
        "title",
        "model_endpoint",
        "previous_topic",
        *enrichment.ENRICHMENT_COLUMNS[1:],
    )


def enriched_content_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report entity and competitor mentions by topic from ``web_content_enriched``, regardless of which job wrote it.

    If the table does not exist in the workspace, it is first built using the word lists.
    """
    workspace = workspace or Workspace.fresh(spark)
    if not workspace.has_table(enrichment.ENRICHED_TABLE):
        enrich_pages(spark, data_dir, workspace)
    return enrichment.count_mentions_by_topic(
        workspace.table(enrichment.ENRICHED_TABLE)
    )


def enrich_with_sql(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Classify, summarize and extract entities from the wide page table in a single SQL statement.

    The SQL functions use the configured model, logging calls in the workspace, or the word lists if there is none.
    """
    word_lists = _load_word_lists(spark, data_dir, TOPIC, ENTITY)
    sql_functions.register_text_functions(spark)
    if model := get_configured_model(spark):
        sql_functions.register_model_functions(
            spark, model, get_configured_endpoint(spark, DEFAULT_ENDPOINT), workspace
        )
    else:
        sql_functions.register_word_list_functions(word_lists)
    return spark.sql(
        f"SELECT source_key, title, content_type, {_ENRICHMENT_COLUMNS_SQL} FROM {{web_content_raw}}",
        args={"topics": F.lit(word_lists.labels(TOPIC))},
        web_content_raw=star_schema.build_wide_table(_read_docs(spark, data_dir)),
    )


def logged_sql_calls(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: LiveModel | None = None,
) -> DataFrame:
    """Apply all four SQL model functions to each page's text and return the joined usage and payload log records.

    The responses are written to the ``sql_answers`` table.
    """
    workspace = workspace or Workspace.fresh(spark)
    model = (
        model or get_configured_model(spark) or LiveModel(stand_ins.signing_endpoint)
    )
    endpoint = get_configured_endpoint(spark, DEFAULT_ENDPOINT)
    sql_functions.register_model_functions(
        spark, model, endpoint, workspace, models.SERVICE_CALLER_ID
    )
    answers = spark.sql(
        f"SELECT source_key, {_ENRICHMENT_COLUMNS_SQL}, ai_query(:endpoint, full_text) AS answer FROM {{web_content_raw}}",
        args={"topics": F.lit(list(SECTION_LABELS)), "endpoint": endpoint},
        web_content_raw=star_schema.build_wide_table(_read_docs(spark, data_dir)),
    )
    workspace.overwrite_table("sql_answers", answers)
    text_exprs = (
        f"{chat.extract_prompt('request_body')} AS prompt",
        f"{chat.extract_reply('response_body')} AS reply",
    )
    # Calls made from SQL are logged without a source_key.
    payloads = (
        open_payload_log(workspace)
        .read()
        .filter("source_key IS NULL")
        .selectExpr("request_id", *text_exprs)
    )
    calls = open_usage_log(workspace).read().join(payloads, "request_id")
    return calls.select(
        "task",
        "caller_id",
        "endpoint",
        "status_code",
        "input_tokens",
        "prompt",
        "reply",
    )


def classify_text(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = SECTION_LABELS
) -> DataFrame:
    """Classify each page section with the best match from ``labels``, and register the ``ai_classify`` SQL function."""
    return enrichment.classify_sections(
        _read_docs(spark, data_dir),
        _register_word_list_function(spark, data_dir, TOPIC),
        labels,
    )


def summarize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each text to its leading sentences, up to 100 words, and register the ``ai_summarize`` SQL function."""
    sql_functions.register_text_functions(spark)
    return enrichment.summarize(
        read_for_parsing(spark, data_dir, "documents"), "text"
    ).drop("text")


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's people, organizations, products and technologies, and register the ``ai_extract`` SQL function."""
    return enrichment.extract_page_entities(
        _read_docs(spark, data_dir),
        _register_word_list_function(spark, data_dir, ENTITY),
    )


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic distribution of pages within each content type."""
    return enrichment.compute_topic_shares(
        _read_docs(spark, data_dir), _load_word_lists(spark, data_dir, TOPIC)
    )


def entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the people, companies, products and technologies that pages mention."""
    return enrichment.rank_entities(
        _read_docs(spark, data_dir), _load_word_lists(spark, data_dir, ENTITY)
    )


def competitor_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mention count and first occurrence of each competitor per page."""
    return enrichment.find_competitors(
        _read_docs(spark, data_dir), _load_word_lists(spark, data_dir, COMPETITOR)
    )


def prompt_per_row(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: LiveModel | None = None,
) -> DataFrame:
    """Run a free-form prompt on each page's headline using the ``ai_query`` SQL function."""
    model = (
        model or get_configured_model(spark) or LiveModel(stand_ins.signing_endpoint)
    )
    sql_functions.register_query_function(spark, model, workspace)
    return spark.sql(
        """
        SELECT source_key, prompt, ai_query(:endpoint, prompt) AS answer
        FROM (SELECT source_key, concat(:question, content_body.headline) AS prompt FROM {docs})
        """,
        args={
            "endpoint": get_configured_endpoint(spark, DEFAULT_ENDPOINT),
            "question": BUYER_PROMPT,
        },
        docs=_read_docs(spark, data_dir),
    )


def model_enrich_pages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Write ``web_content_enriched`` with each page's topic, summary, entities and competitors, using a model.

    The candidate topics are the labels of the topic list. Every call is logged. A rerun retries only calls
    that timed out, were throttled or returned a server error.
    """
    workspace = workspace or Workspace.fresh(spark)
    enrich = _build_model_enricher(spark, data_dir, workspace, model)
    return workspace.overwrite_table(
        enrichment.ENRICHED_TABLE, enrich(_read_docs(spark, data_dir))
    )


def model_value_propositions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Write ``page_analyses`` with each page's value proposition for technology executives and competitive positioning."""
    workspace = workspace or Workspace.fresh(spark)
    client, endpoint = _build_client(spark, data_dir, workspace, model)
    analyses = flows.ask_about_pages(
        _read_docs(spark, data_dir), client, endpoint, model_enrichment.ANALYSIS_TASKS
    )
    return workspace.overwrite_table("page_analyses", analyses)


def _build_client(
    spark: SparkSession, data_dir: str, workspace: Workspace, model: Model | None
) -> tuple[ModelClient, str]:
    stub_model = stand_ins.WordListStubModel(
        _load_word_lists(spark, data_dir, TOPIC, ENTITY, COMPETITOR)
    )
    model, endpoint = resolve_model_or_stub(spark, model, stub_model, DEFAULT_ENDPOINT)
    return build_configured_client(workspace, model, resend=True), endpoint


def _build_model_enricher(
    spark: SparkSession, data_dir: str, workspace: Workspace, model: Model | None
) -> flows.Enricher:
    client, endpoint = _build_client(spark, data_dir, workspace, model)
    topics = _load_word_lists(spark, data_dir, TOPIC).labels(TOPIC)
    return partial(
        flows.enrich_with_model, client=client, endpoint=endpoint, topics=topics
    )


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "page_docs")


def _load_word_lists(spark: SparkSession, data_dir: str, *names: str) -> WordLists:
    return WordLists(read_table(spark, data_dir, "watch_terms"), *names)


def _register_word_list_function(
    spark: SparkSession, data_dir: str, name: str
) -> WordLists:
    """Load a word list, register its SQL function and return the list."""
    word_lists = _load_word_lists(spark, data_dir, name)
    sql_functions.register_word_list_functions(word_lists)
    return word_lists
