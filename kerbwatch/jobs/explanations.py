"""Jobs that generate and store explanations for surges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from kerbwatch.jobs.documents import index_messages
from kerbwatch.jobs.indexing import StoredIndex
from kerbwatch.models.calls import Embedder, Model, generate
from kerbwatch.models.word_hashing import WORD_HASHING
from kerbwatch.operators import explain
from kerbwatch.operators.alerts import filter_surge_alerts
from kerbwatch.operators.keyed import anti_join_null_safe
from kerbwatch.sources import schemas
from kerbwatch.sources.lookup import LookupTable
from kerbwatch.sources.tables import Table

NO_DOCUMENTS_ERROR = "no documents were retrieved"


@dataclass(frozen=True)
class Explainer:
    """The models and retrieval settings used to explain surges.

    Without a ``writer``, explanations come from a template. ``time_zone`` applies to clock times
    in the documents and defaults to UTC. Without a message ``index``, search is brute force: every
    query is compared with every vector. Without a ``texts`` lookup table, fetching the text of the
    search hits requires a full scan of the vector table.
    """

    embedder: Embedder = WORD_HASHING
    writer: Model | None = None
    time_zone: str | None = None
    index: StoredIndex | None = None
    texts: LookupTable | None = None

    def enrich(self, surges: DataFrame, vectors: DataFrame) -> DataFrame:
        """Add the retrieved texts and the cause to each surge."""
        lookups = self.index and self.index.search, self.texts and self.texts.around
        return explain.enrich(
            surges, vectors, self.embedder, self.writer, self.time_zone, *lookups
        )

    def load(self, messages: DataFrame, target: str) -> Table:
        """Rebuild the ``target`` vector table and any index or text table from ``messages``."""
        vector_table = index_messages(messages, target, self.embedder)
        self.prepare(vector_table.read())
        return vector_table

    def prepare(self, vectors: DataFrame) -> None:
        """Rebuild the index and text table, if configured, from the stored ``vectors``."""
        if self.texts:
            self.texts.replace(vectors)
        if self.index:
            self.index.build(vectors)


def text_table(spark: SparkSession, root: str) -> LookupTable:
    """Return the lookup table of embedded message texts, keyed by id."""
    return LookupTable(spark, f"{root}/texts", schemas.MESSAGE_TEXT)


def enrich_alerts(
    alerts: DataFrame,
    messages: DataFrame,
    root: str,
    explainer: Explainer = Explainer(),
) -> Table:
    """Index ``messages``, use them to explain each surge alert and overwrite the enriched table."""
    vector_table = explainer.load(messages, f"{root}/vectors")
    table = Table(alerts.sparkSession, f"{root}/enriched", schemas.ENRICHED_ALERT)
    table.replace(explainer.enrich(filter_surge_alerts(alerts), vector_table.read()))
    return table


def record_answers(prompts: DataFrame, target: str, model: Model) -> Table:
    """Store the language model's response or error for each alert's ``prompt``.

    A null prompt means the alert has no documents yet, so the model call is skipped and the error
    is set to ``NO_DOCUMENTS_ERROR``. Later runs process only new or previously failed alerts.
    """
    table = Table(
        prompts.sparkSession, target, schemas.MODEL_RESPONSE, keys=["alert_id"]
    )
    pending = anti_join_null_safe(
        prompts, table.read().filter("error IS NULL"), table.keys
    )
    error = when(isnull("prompt"), NO_DOCUMENTS_ERROR).otherwise(col("error"))
    responses = generate(pending, ["prompt"], model).withColumn("error", error)
    table.upsert(responses.withColumnRenamed("answer", "anomaly_reason"))
    return table
