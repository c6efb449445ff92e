"""The whole project as one job: delivered archives to cleaned rows, both models, and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators import aggregates as agg
from flightlab.operators import sampling, stats
from flightlab.plans import models
from flightlab.plans.deliveries import ingest_archives
from flightlab.schema import CORRELATION_COLUMNS
from flightlab.session import new_work_dir


def chart_data(clean: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Flights per year (half sample), per month (75% sample) and the correlation matrix, written
    under ``out_dir``."""
    charts = {
        "flights_by_year": agg.count_by(sampling.sample_rows(clean, 0.5, 42), ["Year"]),
        "flights_by_month": agg.count_by(sampling.sample_rows(clean, 0.75, 42), ["Month"]),
        "correlation_matrix": stats.correlation_matrix(clean, CORRELATION_COLUMNS),
    }
    for name, df in charts.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: clean.sparkSession.read.parquet(f"{out_dir}/{name}") for name in charts}


def archive_to_models(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the archives, clean, fit and evaluate both models, write the chart data; return
    one row per reported figure: (stage, metric, value)."""
    work_dir = work_dir or new_work_dir(spark, "project")
    clean = ingest_archives(spark, tables_dir, job_dir=f"{work_dir}/ingest", csv_out=f"{work_dir}/cleaned")
    figures: list[tuple[str, str, float | None]] = [("ingest", "cleaned_rows", float(clean.count()))]

    holdout = models.duration_model_on(clean, f"{work_dir}/models/duration").head()
    figures += [("duration_model", k, _num(holdout[k])) for k in ["train_rows", "test_rows", "mse", "rmse", "r2"]]

    tuned = [r for r in models.duration_model_tuned_on(clean, f"{work_dir}/models/duration_tuned").collect()
             if r["best"]][0]
    figures += [("duration_model_tuned", k, _num(tuned[k]))
                for k in ["reg_param", "elastic_net_param", "cv_rmse", "test_mse", "test_rmse", "test_r2"]]

    cells = models.delay_model_onehot_on(clean, f"{work_dir}/models/delay")
    counts = cells.agg(*[F.sum(F.when(F.col("label") == lab, F.col(f"predicted_{p}"))).alias(name)
                         for name, lab, p in [("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0)]]).head()
    tp, fp, fn, tn = (counts[k] or 0 for k in ["tp", "fp", "fn", "tn"])
    total = tp + fp + fn + tn
    figures += [("delay_model_onehot", "tp", float(tp)), ("delay_model_onehot", "fp", float(fp)),
                ("delay_model_onehot", "fn", float(fn)), ("delay_model_onehot", "tn", float(tn)),
                ("delay_model_onehot", "accuracy", (tp + tn) / total if total else None),
                ("delay_model_onehot", "precision", tp / (tp + fp) if tp + fp else None),
                ("delay_model_onehot", "recall", tp / (tp + fn) if tp + fn else None)]

    roc = models.delay_model_roc_on(clean)
    roc.write.parquet(f"{work_dir}/charts/roc_curve")
    first = roc.select("test_auc").head()
    figures += [("delay_model_roc", "test_auc", _num(first[0]) if first else None),
                ("delay_model_roc", "roc_points", float(roc.count()))]

    charts = chart_data(clean, f"{work_dir}/charts")
    figures += [("charts", f"{name}_rows", float(df.count())) for name, df in charts.items()]
    return spark.createDataFrame(figures, "stage string, metric string, value double")


def _num(v) -> float | None:
    return None if v is None else float(v)
