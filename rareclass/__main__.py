"""Run one job by name and write its result as Parquet.

    python -m rareclass JOB TABLES_DIR OUTPUT_DIR [--model-dir FOLDER]

The session comes from ``spark-submit`` or the local defaults; the shared
folder for intermediate tables is ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rareclass.plans import cleaning, correlation, intake, matrix, models, rebalance, records, scoring, studies

JOBS = {
    fn.__name__: fn
    for fn in (
        records.upsert_health_records, records.merge_deliveries, records.record_version_counts, records.null_profile,
        records.class_counts, records.class_rates_by_site, records.approx_distinct_records_by_site,
        records.record_quality_violations, records.category_stroke_rates, records.category_modes,
        cleaning.clean_encode_records, cleaning.category_codes, cleaning.impute_mean,
        cleaning.assemble_features, cleaning.standardize_features, cleaning.feature_summary,
        cleaning.approx_feature_quantiles, cleaning.preview_rows,
        rebalance.minority_blocks, rebalance.minority_neighbor_pairs, rebalance.minority_knn_blocked,
        rebalance.minority_knn_exact, rebalance.minority_knn_approx, rebalance.smote_samples,
        rebalance.smote_rebalance, rebalance.rebalance_class_counts, rebalance.rebalance_row_counts,
        rebalance.label_codes, rebalance.hash_split, rebalance.stratified_split,
        correlation.correlation_pairs, correlation.correlation_pairs_mean_filled,
        correlation.correlation_report,
        matrix.matrix_cell_validation, matrix.matrix_add, matrix.gram_matrix, matrix.matrix_vector,
        matrix.matrix_multiply, matrix.feature_gram_matrix,
        models.train_decision_tree, models.train_random_forest, models.train_logistic,
        models.compare_models, models.train_raw_forest, models.train_only_rebalance_eval,
        models.smote_train_only_counts,
        models.score_holdout, models.logistic_coefficients,
        scoring.score_batch, scoring.model_roundtrip,
        studies.compare_rebalancing, studies.backtest_saved_model, studies.risk_band_report,
        studies.explain_decision_tree, studies.tune_logistic, studies.request_drift,
        intake.ingest_health_csv, intake.csv_inferred_schema, intake.intake_file_counts,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rareclass", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--model-dir", help="saved model for score_batch, instead of training one")
    args = parser.parse_args(argv)
    if args.model_dir and args.job != "score_batch":
        parser.error("--model-dir goes with score_batch")
    options = {"model_dir": args.model_dir} if args.model_dir else {}
    spark = SparkSession.builder.appName(f"rareclass-{args.job}").getOrCreate()
    # The output folder must not exist yet: nothing already there is replaced.
    JOBS[args.job](spark, args.tables_dir, **options).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
