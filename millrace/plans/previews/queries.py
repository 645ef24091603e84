"""Previews for all batch jobs, combined into one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json

from millrace.operators.ranking import top_k
from millrace.operators.summary import union_sections
from millrace.plans.previews.listings import PREVIEW_SPECS, PreviewSpec


def job_row_previews(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows of each dataset in ``PREVIEW_SPECS`` as JSON, with its total row count."""
    return union_sections(
        *(
            _build_preview(spec, spec.rows(spark, data_dir), count)
            for spec in PREVIEW_SPECS
        )
    )


def _build_preview(spec: PreviewSpec, rows: DataFrame, count: int) -> DataFrame:
    record_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    preview = top_k(
        spec.first(rows, count).withColumn("record", record_json),
        [spec.order or "record"],
        count,
    )
    total_rows = rows.agg(F.count("*")).scalar().alias("total_rows")
    return preview.select(
        lit(spec.name).alias("preview"), "place", total_rows, "record"
    )
