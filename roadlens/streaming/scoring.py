"""Scoring streamed accidents with a stored model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.fields import strict_int
from roadlens.schemas import ACCIDENT, Study
from roadlens.sources.lines import parse_records
from roadlens.streaming.feed import run_to_end, use_disk_state_store

SCORED = ("line_id", "accident_index")


def predicted(lines: DataFrame, model: PipelineModel, study: Study) -> DataFrame:
    """Every accepted accident line with its label as sent and the model's ``prediction``.

    The prediction is null if a feature is no 32-bit integer. The label is not used. Works on streams and on plain tables alike.
    """
    records = parse_records(lines, ACCIDENT)
    types = dict(records.dtypes)
    codes = {c: strict_int(c) if types[c] == "string" else F.col(c) for c in study.features}
    coded = records.select(*SCORED, study.label, *[code.alias(c) for c, code in codes.items()])
    readable = " and ".join(f"`{c}` is not null" for c in study.features)
    # The model takes numbers only, so unreadable codes are 0 on the way through it.
    filled = coded.withColumn("readable", F.expr(readable)).fillna(0, list(study.features))
    return model.transform(filled).select(
        *SCORED, study.label, F.when(F.col("readable"), F.col("prediction")).alias("prediction"))


def score_lines(lines: DataFrame, model: PipelineModel, study: Study, path: str, checkpoint: str, available_now: bool = True):
    """Append the predictions for a stream of lines, each delivered once, to a Parquet folder."""
    use_disk_state_store(lines.sparkSession)
    writer = predicted(lines, model, study).writeStream.format("parquet").option("path", path)
    return run_to_end(writer, checkpoint, available_now)
