"""Streaming classification of patent abstracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from patentloom.operators.actions import create_local_df
from patentloom.schemas import DOUBLE, LONG, RAW_ABSTRACTS, TEXT, define_table
from patentloom.sources.warehouse import Transaction, Warehouse
from patentloom.streaming.arrivals import make_batch_reader
from patentloom.streaming.sink import is_batch_committed, start_merge_stream
from patentloom.text.model import SectionModel, predict

PREDICTIONS = define_table(
    "predictions",
    [],
    line_no=LONG,
    patent_id=TEXT,
    has_text=BooleanType(),
    predicted_section=TEXT,
    confidence=DOUBLE,
)
SCORING_LOG = define_table("scoring_log", ["batch_id"], batch_id=LONG, scored=LONG)


def score_abstracts(
    abstract_stream: DataFrame,
    model: SectionModel | None,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a prediction for each incoming abstract row to the `predictions` table."""

    def merge_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(txn, SCORING_LOG, batch_id):
            abstracts = make_batch_reader(batch_df)(RAW_ABSTRACTS)
            _, scored_count = txn.append(
                PREDICTIONS, predict(model, abstracts, "patent_abstract")
            )
            log_df = create_local_df(
                txn.spark, [(batch_id, scored_count)], SCORING_LOG.schema
            )
            txn.append(SCORING_LOG, log_df)

    warehouse = Warehouse(abstract_stream.sparkSession, output_dir)
    return start_merge_stream(
        warehouse, abstract_stream, "score_abstracts", merge_batch, every
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the predictions from all committed micro-batches."""
    return Warehouse(spark, output_dir).read(PREDICTIONS)
