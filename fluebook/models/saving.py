"""Publish a model together with its evaluation metrics."""

import logging

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

from fluebook.sources.commits import atomic_publish
from fluebook.sources.documents import write_document

log = logging.getLogger(__name__)


def publish_model(
    model: MLWritable | DataFrame, metrics: DataFrame, out_dir: str | None
) -> None:
    """Atomically publish ``model`` with its single-row ``metrics`` as JSON, and log the metrics."""
    spark = metrics.sparkSession
    with atomic_publish(spark, out_dir) as publish_dir:
        writer = (
            model.write.format("parquet")
            if isinstance(model, DataFrame)
            else model.write()
        )
        writer.save(f"{publish_dir}/model")
        write_document(metrics, f"{publish_dir}/evaluation")
    log.info(
        "Saved %s/model: %s",
        publish_dir,
        spark.read.text(f"{publish_dir}/evaluation").first().value,
    )
