"""Jobs that rebalance the cleaned table with SMOTE and split it for training.

The rebalanced table R holds every cleaned row (``sample_no`` 0, sign ``O``)
and ten synthetic rows per minority seed with a neighbour (sign ``N``), keyed
by ``(id, sample_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.draws import hash32_sql
from rareclass.operators import neighbors, smote, split
from rareclass.plans import sql_parts as q
from rareclass.plans.cleaning import fitted_cleaning
from rareclass.session import cut_lineage, fresh_dir
from rareclass.sources.tables import write_table
from rareclass.spec import FEATURE_SCALES, FEATURES, SmoteSpec

SMOTE = SmoteSpec()


def cleaned_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table, checkpointed: rebalancing reads it more than once."""
    return cut_lineage(fitted_cleaning(spark, tables_dir)[1])


def blocked_seeds(clean: DataFrame, spec: SmoteSpec = SMOTE) -> DataFrame:
    seeds = neighbors.minority_seeds(clean, spec.features)
    blocks = neighbors.block_count(seeds.count(), spec.block_size)
    return neighbors.assign_blocks(seeds, blocks, spec.seed)


def minority_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minority seed's block, from a hash of its id."""
    return blocked_seeds(cleaned_cut(spark, tables_dir)).select("id", "block")


def minority_neighbor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of distinct seeds sharing a block, with their distance."""
    pairs = neighbors.neighbor_pairs(blocked_seeds(cleaned_cut(spark, tables_dir)), FEATURES)
    return pairs.select("id", "neighbor_id", "block", "sqdist")


def minority_knn_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seed's five nearest other seeds within its block."""
    knn = neighbors.knn_within_blocks(blocked_seeds(cleaned_cut(spark, tables_dir)), FEATURES, SMOTE.k)
    return knn.select("id", "block", F.col("rank").cast("int").alias("rank"), "neighbor_id", "sqdist")


def minority_knn_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seed's five exact nearest other seeds over all seeds."""
    seeds = neighbors.minority_seeds(cleaned_cut(spark, tables_dir), FEATURES)
    knn = neighbors.knn_exact(seeds, FEATURES, SMOTE.k)
    return knn.select("id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "sqdist")


def minority_knn_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near neighbours of every seed over all seeds, approximately."""
    seeds = neighbors.minority_seeds(cleaned_cut(spark, tables_dir), FEATURES)
    knn = neighbors.knn_approx(seeds, FEATURES, SMOTE.k)
    return knn.select("id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "sqdist")


def samples_of(clean: DataFrame, spec: SmoteSpec = SMOTE) -> DataFrame:
    knn = neighbors.knn_within_blocks(blocked_seeds(clean, spec), spec.features, spec.k)
    return smote.smote_samples(knn, spec.features, spec.n, spec.seed)


def smote_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten synthetic rows per seed, interpolated toward a random near neighbour."""
    return samples_of(cleaned_cut(spark, tables_dir))


def rebalanced_from(clean: DataFrame, spec: SmoteSpec = SMOTE) -> DataFrame:
    return smote.rebalance(clean, samples_of(clean, spec), FEATURE_SCALES)


def build_rebalanced_with_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Clean, oversample and write the rebalanced table with its class counts
    before and after; return the fitted cleaning model and the written table."""
    out = out_dir or fresh_dir(spark, "rebalance")
    model, table = fitted_cleaning(spark, tables_dir)
    clean = cut_lineage(table)
    written = write_table(rebalanced_from(clean), f"{out}/rebalanced")
    smote.provenance_counts(clean.withColumn("sign", F.lit("O"))).write.parquet(
        f"{out}/class_counts_before")
    smote.provenance_counts(written).write.parquet(f"{out}/class_counts_after")
    return model, written


def build_rebalanced(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, oversample and write the rebalanced table; return the written table."""
    return build_rebalanced_with_model(spark, tables_dir, out_dir)[1]


def smote_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cleaned originals plus rounded synthetic minority rows, tagged by provenance."""
    return build_rebalanced(spark, tables_dir)


def rebalance_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the rebalanced table by class and provenance."""
    return smote.provenance_counts(build_rebalanced(spark, tables_dir))


def rebalance_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and synthetic minority rows of the rebalanced table."""
    return smote.row_counts(build_rebalanced(spark, tables_dir))


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the label values of the rebalanced table by falling frequency."""
    return split.label_codes(build_rebalanced(spark, tables_dir), "stroke")


def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70/30 row-by-row split of the rebalanced table."""
    return split.hash_split(build_rebalanced(spark, tables_dir), ["id", "sample_no"]).select(
        "id", "sample_no", "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 split within each class of the rebalanced table."""
    return split.stratified_split(build_rebalanced(spark, tables_dir), ["id", "sample_no"], "stroke").select(
        "id", "sample_no", "stroke", "split")


# ---------------------------------------------------------------------------
# Check SQL for DuckDB.
# ---------------------------------------------------------------------------

def _h(tag: str, *keys: str) -> str:
    return hash32_sql(tag, SMOTE.seed, *keys)


_DIST = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES)
_SEEDS = ("seeds AS (SELECT id, " + ", ".join(FEATURES) + " FROM clean WHERE stroke = 1 AND "
          + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES) + ")")
_BLK = (f"blk AS (SELECT seeds.*, CAST({_h('block', 'id')} % nb.b AS INTEGER) AS block FROM seeds, "
        f"(SELECT CAST(greatest(1, ceil(count(*) / {SMOTE.block_size})) AS BIGINT) AS b FROM seeds) nb)")
_PAIRS = ("pairs AS (SELECT a.id AS id, b.id AS neighbor_id, a.block AS block, " + _DIST + " AS sqdist, "
          + ", ".join(f"a.{f} AS a_{f}, b.{f} AS b_{f}" for f in FEATURES)
          + " FROM blk a JOIN blk b ON a.block = b.block AND a.id <> b.id WHERE " + _DIST + " > 0)")
_KNN = (f"knn AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(sqdist, 6), neighbor_id) AS rank "
        f"FROM pairs QUALIFY rank <= {SMOTE.k})")
_SAMPLES = ",\n".join([
    "kk AS (SELECT id, count(*) AS kp FROM knn GROUP BY id)",
    f"drawn AS (SELECT kk.id AS id, s.sample_no AS sample_no, "
    f"1 + {_h('nb', 'kk.id', 's.sample_no')} % kk.kp AS pick, "
    f"{_h('gap', 'kk.id', 's.sample_no')} / 4294967296.0 AS gap "
    f"FROM kk, (SELECT CAST(range AS INTEGER) AS sample_no FROM range(1, {SMOTE.n + 1})) s)",
    "samples AS (SELECT d.id, d.sample_no, k.block, k.neighbor_id, d.gap, 1 AS stroke, "
    + ", ".join(f"k.a_{f} + d.gap * (k.b_{f} - k.a_{f}) AS {f}" for f in FEATURES)
    + " FROM drawn d JOIN knn k ON d.id = k.id AND d.pick = k.rank)",
])
_REBALANCED = (
    "rebalanced AS (SELECT id, 0 AS sample_no, stroke, " + ", ".join(FEATURES) + ", 'O' AS sign FROM clean "
    "UNION ALL SELECT id, sample_no, stroke, "
    + ", ".join(f"CAST(CAST(CAST({f} AS VARCHAR) AS DECIMAL(18, {FEATURE_SCALES[f]})) AS DOUBLE) AS {f}"
                for f in FEATURES)
    + ", 'N' AS sign FROM samples)"
)

MINORITY_BLOCKS_SQL = q.with_clean("SELECT id, block FROM blk", _SEEDS, _BLK)
MINORITY_NEIGHBOR_PAIRS_SQL = q.with_clean("SELECT id, neighbor_id, block, sqdist FROM pairs",
                                           _SEEDS, _BLK, _PAIRS)
MINORITY_KNN_BLOCKED_SQL = q.with_clean("SELECT id, block, rank, neighbor_id, sqdist FROM knn",
                                        _SEEDS, _BLK, _PAIRS, _KNN)
MINORITY_KNN_EXACT_SQL = q.with_clean(
    "SELECT id, rank, neighbor_id, sqdist FROM knn", _SEEDS,
    "blk AS (SELECT seeds.*, 0 AS block FROM seeds)", _PAIRS, _KNN)
SMOTE_SAMPLES_SQL = q.with_clean("SELECT * FROM samples", _SEEDS, _BLK, _PAIRS, _KNN, _SAMPLES)
SMOTE_REBALANCE_SQL = q.with_clean("SELECT * FROM rebalanced", _SEEDS, _BLK, _PAIRS, _KNN, _SAMPLES,
                                   _REBALANCED)
REBALANCE_CLASS_COUNTS_SQL = q.with_clean(
    "SELECT stroke, sign, count(*) AS rows FROM rebalanced GROUP BY 1, 2",
    _SEEDS, _BLK, _PAIRS, _KNN, _SAMPLES, _REBALANCED)
REBALANCE_ROW_COUNTS_SQL = q.with_clean(
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE sign = 'N' AND stroke = 1) AS synthetic_rows "
    "FROM rebalanced", _SEEDS, _BLK, _PAIRS, _KNN, _SAMPLES, _REBALANCED)
LABEL_CODES_SQL = q.with_clean(
    "SELECT stroke, count(*) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, stroke) - 1 AS DOUBLE) "
    "AS code FROM rebalanced WHERE stroke IS NOT NULL GROUP BY stroke",
    _SEEDS, _BLK, _PAIRS, _KNN, _SAMPLES, _REBALANCED)
HASH_SPLIT_SQL = q.with_clean(
    f"SELECT id, sample_no, CASE WHEN {_h('split', 'id', 'sample_no')} / 4294967296.0 < 0.7 "
    "THEN 'train' ELSE 'test' END AS split FROM rebalanced",
    _SEEDS, _BLK, _PAIRS, _KNN, _SAMPLES, _REBALANCED)
STRATIFIED_SPLIT_SQL = q.with_clean(
    f"SELECT id, sample_no, stroke, CASE WHEN {_h('strat', 'stroke', 'id', 'sample_no')} / 4294967296.0 < 0.7 "
    "THEN 'train' ELSE 'test' END AS split FROM rebalanced WHERE stroke IS NOT NULL",
    _SEEDS, _BLK, _PAIRS, _KNN, _SAMPLES, _REBALANCED)
