"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and mix.

Each stage reads the full output of the previous one and is saved as Parquet, so executor loss only recomputes part of
one stage. Stages preserve all input columns regardless of name; ``n_chars`` is recomputed when the text is edited.
Empty input produces empty output. See the operators in ``millrace.llm`` for how nulls, ties and duplicates are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR [--after STAGE]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from millrace.llm.decontamination import find_contamination
from millrace.llm.line_dedup import dedup_lines
from millrace.llm.mixing import expand_mix, plan_mix
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.queries import source_weight
from millrace.llm.tables import BENCHMARK, DOCUMENTS
from millrace.session import build_session, tune_shuffle_partitions
from millrace.sources import files
from millrace.sources.workspace import resolve_output_path, save_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are too short, repetitive or lose too much text."""
    return _restore_columns(
        docs, apply_quality_rules(_pack_extra_columns(docs)).filter("kept"), edited=True
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the first document that contains it. Documents left empty are retained."""
    return _restore_columns(docs, dedup_lines(_pack_extra_columns(docs)), edited=True)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster."""
    return _restore_columns(docs, drop_near_duplicates(_pack_extra_columns(docs)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Removing only the matched span could leave an adjacent answer."""
    return _restore_columns(
        docs,
        find_contamination(
            _pack_extra_columns(docs), BENCHMARK.read(spark, sf_dir)
        ).filter("NOT contaminated"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document with its ``epoch``, overwriting any column of that name."""
    return _restore_columns(
        docs, expand_mix(plan_mix(_pack_extra_columns(docs), source_weight())), "epoch"
    )


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, save each output under its stage name, and return the mix.

    To resume an interrupted run, set ``after`` to the last stage it saved in ``output_dir``.
    """
    stage_names = [name for name, _ in STAGES]
    remaining_stages = STAGES[stage_names.index(after) + 1 :] if after else STAGES
    docs = (
        _read_completed_stage(spark, resolve_output_path(spark, output_dir, after))
        if after
        else DOCUMENTS.read(spark, sf_dir)
    )
    for name, stage in remaining_stages:
        docs = save_table(
            stage(spark, docs, sf_dir), resolve_output_path(spark, output_dir, name)
        )
    return docs


def _read_completed_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read a stage's saved output. Raise if the ``_SUCCESS`` marker is missing, as the write may be partial."""
    if not files.exists(spark, f"{stage_dir}/_SUCCESS"):
        raise ValueError(f"{stage_dir} holds no finished stage.")
    return spark.read.parquet(stage_dir)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all non-text columns into ``others`` so operators can't overwrite them."""
    extra_cols = (
        col("`{}`".format(name.replace("`", "``")))
        for name in docs.columns
        if name != "text"
    )
    return docs.select("doc_id", "text", "source", struct(*extra_cols).alias("others"))


def _restore_columns(
    docs: DataFrame, result_df: DataFrame, *added_cols: str, edited: bool = False
) -> DataFrame:
    """Unpack the original columns of ``docs`` from an operator's ``result_df`` and append ``added_cols``."""
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in docs.columns
    }
    if edited and "n_chars" in columns:
        columns["n_chars"] = length("text").cast("bigint")
    restored_cols = (
        value.alias(name)
        for name, value in columns.items()
        if name.lower() not in added_cols
    )
    return result_df.select(*restored_cols, *added_cols)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder for each stage's table")
    parser.add_argument(
        "--after",
        choices=list(dict(STAGES)),
        help="go on from what an earlier run saved for it",
    )
    args = parser.parse_args()
    with build_session("millrace corpus pipeline") as spark:
        tune_shuffle_partitions(spark, args.data_dir)
        mix_df = run(spark, args.data_dir, args.output_dir, args.after)
        print(f"{mix_df.count()} documents in the mix")


if __name__ == "__main__":
    main()
