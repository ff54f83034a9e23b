"""Jobs around the stored RBF purchase classifier: request parsing, feature
vectors, batch scoring, model storage round trip, and evaluation on events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import feature_key, level_of
from shopflow.operators import metrics
from shopflow.operators.features import label, with_slots
from shopflow.operators.kernel_model import RbfModel
from shopflow.session import job_output, spread_rows
from shopflow.sources.events import load_clean_events
from shopflow.sources.requests import BAD_ITEM, latest_copy, parse_requests, request_status
from shopflow.sources.sinks import write_parquet
from shopflow.sources.tables import read_scoring_requests
from shopflow.plans.sql import CLEAN_EVENTS_CTE


def parse_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every request body (retries too), with position and validity."""
    return parse_requests(read_scoring_requests(spark, data_dir))


def _items_with_slots(items: DataFrame, model: RbfModel) -> DataFrame:
    return with_slots(items, model.manifest, "brand", "category")


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse (request_id, item_pos, slot, value) vectors of valid items of distinct requests."""
    model = RbfModel.load(spark, data_dir)
    items = parse_requests(latest_copy(read_scoring_requests(spark, data_dir))).where("valid")
    slotted = _items_with_slots(items, model)
    entries = F.array(
        F.struct(F.lit(0).alias("slot"), model.scaled_price(F.col("price")).alias("value")),
        F.struct(F.col("brand_slot").alias("slot"), F.lit(1.0).alias("value")),
        F.struct(F.col("category_slot").alias("slot"), F.lit(1.0).alias("value")))
    return (slotted.select("request_id", "item_pos", F.explode(entries).alias("e"))
            .where(F.col("e.slot").isNotNull())
            .select("request_id", "item_pos", F.col("e.slot").cast("int").alias("slot"),
                    F.col("e.value").cast("double").alias("value")))


def score_requests(requests: DataFrame, model: RbfModel) -> DataFrame:
    """(request_id, predictions, margins, error) per distinct request, arrays in item order.

    Items are featurised and scored as rows; each request's items (at most a
    body's worth) are gathered back into ordered arrays.
    """
    unique = latest_copy(requests).withColumn("_status", request_status(F.col("body")))
    items = _items_with_slots(parse_requests(unique.select("request_id", "body")), model)
    margin = model.margin(model.scaled_price(F.col("price")), F.col("brand_slot"), F.col("category_slot"))
    scored = items.withColumn("margin", F.when(F.col("valid"), margin))
    gathered = scored.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", "margin", "valid"))).alias("_items"),
        F.bool_and("valid").alias("_all_valid"))
    joined = unique.select("request_id", "_status").join(gathered, on="request_id", how="left")
    items_arr = F.coalesce(F.col("_items"), F.array().cast("array<struct<item_pos:int,margin:double,valid:boolean>>"))
    bad_body = F.col("_status").isNotNull()
    margins = F.transform(items_arr, lambda e: e["margin"])
    preds = F.transform(items_arr, lambda e: F.when(e["margin"].isNotNull(), (e["margin"] > 0).cast("int")))
    return joined.select(
        "request_id",
        F.when(~bad_body, preds).cast("array<int>").alias("predictions"),
        F.when(~bad_body, margins).cast("array<double>").alias("margins"),
        F.when(bad_body, F.col("_status"))
         .when(F.coalesce(F.col("_all_valid"), F.lit(True)) == F.lit(False), F.lit(BAD_ITEM)).alias("error"))


def response_column() -> F.Column:
    """The JSON reply {"predictions": [...]} of a scored request."""
    return F.to_json(F.struct(F.col("predictions")))


def response_json(scored: DataFrame) -> DataFrame:
    """(request_id, response) with the JSON reply of each request."""
    return scored.select("request_id", response_column().alias("response"))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a batch of JSON requests with the stored classifier; store each JSON reply."""
    model = RbfModel.load(spark, data_dir)
    scored = score_requests(read_scoring_requests(spark, data_dir), model)
    stored = write_parquet(scored, job_output(spark, data_dir, "request_scores"))
    write_parquet(response_json(stored), job_output(spark, data_dir, "request_responses"))
    return stored


def reload_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored classifier, load it back, and list each support vector with feature names."""
    original = RbfModel.load(spark, data_dir)
    path = job_output(spark, data_dir, "stored_model")
    original.save(spark, path)
    return RbfModel.load(spark, path).described(spark)


def _priced_events(spark: SparkSession, data_dir: str, model: RbfModel) -> DataFrame:
    ev = load_clean_events(spark, data_dir).where(F.col("price").isNotNull())
    return with_slots(ev.withColumn("label", label("event_type")), model.manifest, "brand", "category_code")


def score_events_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored classifier's margin and prediction for every clean priced event, with its label."""
    model = RbfModel.load(spark, data_dir)
    ev = _priced_events(spark, data_dir, model)
    scored = spread_rows(ev).withColumn("margin", model.margin(model.scaled_price(F.col("price")),
                                                               F.col("brand_slot"), F.col("category_slot")))
    return scored.select("event_time", "user_id", "product_id", "label", "margin",
                         (F.col("margin") > 0).cast("int").alias("prediction"))


def scored_feature_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, margin, prediction, w): events grouped by distinct features, scored once each.

    Events repeat a small set of (price, brand, category) tuples, so the
    kernel sum runs once per tuple - giving every event of a tuple the very
    same margin - and the evaluation weights each label by its count.
    """
    model = RbfModel.load(spark, data_dir)
    ev = _priced_events(spark, data_dir, model)
    tuples = ev.groupBy("price", "brand_slot", "category_slot").agg(
        F.count_if(F.col("label") == 0).alias("w0"), F.count_if(F.col("label") == 1).alias("w1"))
    scored = spread_rows(tuples).withColumn("margin", model.margin(model.scaled_price(F.col("price")),
                                                                   F.col("brand_slot"), F.col("category_slot")))
    per_label = scored.select("margin", F.explode(F.array(
        F.struct(F.lit(0).alias("label"), F.col("w0").alias("w")),
        F.struct(F.lit(1).alias("label"), F.col("w1").alias("w")))).alias("_e"))
    return per_label.where(F.col("_e.w") > 0).select(
        F.col("_e.label").alias("label"), "margin", (F.col("margin") > 0).cast("int").alias("prediction"),
        F.col("_e.w").alias("w"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stored classifier on clean priced events."""
    return metrics.confusion_matrix(scored_feature_tuples(spark, data_dir), "label", "prediction", "w")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages of the stored classifier."""
    return metrics.classification_report(scored_feature_tuples(spark, data_dir), "label", "prediction", "w")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the stored classifier's margin, collinear points dropped."""
    return metrics.roc_curve(scored_feature_tuples(spark, data_dir), "label", "margin", True, "w")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the stored classifier's margin."""
    return metrics.roc_auc(scored_feature_tuples(spark, data_dir), "label", "margin", "w")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per distinct margin threshold, plus the closing point."""
    return metrics.pr_curve(scored_feature_tuples(spark, data_dir), "label", "margin", "w")


# ---- reference SQL -------------------------------------------------------

MODEL_CTES = """params AS (
  SELECT max(value) FILTER (WHERE param = 'price_mean') AS pm, max(value) FILTER (WHERE param = 'price_std') AS ps,
         max(value) FILTER (WHERE param = 'gamma') AS g, max(value) FILTER (WHERE param = 'intercept') AS b
  FROM model_params),
sv AS (SELECT dual_coef, price_scaled, list_distinct(flag_slots) AS s, len(list_distinct(flag_slots)) AS ns FROM support_vectors)"""


def _margin_sql(src: str, z: str, bslot: str, cslot: str, keys: str) -> str:
    return f"""SELECT {keys}, params.b + sum(sv.dual_coef * exp(-params.g * (
    ({z} - sv.price_scaled) ^ 2 + (({bslot}) IS NOT NULL)::INT + (({cslot}) IS NOT NULL)::INT + sv.ns
    - 2 * (coalesce(list_contains(sv.s, {bslot}), false)::INT + coalesce(list_contains(sv.s, {cslot}), false)::INT)))) AS margin
  FROM {src}, sv, params GROUP BY {keys}, params.b, params.g"""


EVENT_TUPLES_CTE = CLEAN_EVENTS_CTE + ",\n" + MODEL_CTES + """,
ev AS (
  SELECT c.*, (c.event_type IS NOT DISTINCT FROM 'purchase')::INT AS label,
         (c.price - (SELECT pm FROM params)) / (SELECT ps FROM params) AS z, fb.slot AS bslot, fc.slot AS cslot
  FROM clean c
  LEFT JOIN feature_slots fb ON fb.feature = 'brand_' || lower(coalesce(c.brand, 'desconocido'))
  LEFT JOIN feature_slots fc ON fc.feature = 'category_code_' || lower(coalesce(c.category_code, 'desconocido'))
  WHERE c.price IS NOT NULL),
tuples AS (SELECT DISTINCT z, bslot, cslot FROM ev),
scored AS (""" + _margin_sql("tuples", "tuples.z", "tuples.bslot", "tuples.cslot",
                             "tuples.z, tuples.bslot, tuples.cslot") + """),
evs AS (SELECT ev.*, s.margin, (s.margin > 0)::INT AS prediction FROM ev JOIN scored s
        ON s.z = ev.z AND s.bslot IS NOT DISTINCT FROM ev.bslot AND s.cslot IS NOT DISTINCT FROM ev.cslot)"""

SCORE_EVENTS_WITH_MODEL_SQL = f"""WITH {EVENT_TUPLES_CTE}
SELECT event_time, user_id, product_id, label, margin, prediction FROM evs"""

CONFUSION_MATRIX_SQL = f"""WITH {EVENT_TUPLES_CTE}
SELECT l AS label, p AS prediction,
       CAST((SELECT count(*) FROM evs WHERE evs.label = l AND evs.prediction = p) AS BIGINT) AS n
FROM (SELECT unnest([0, 0, 1, 1]) AS l, unnest([0, 1, 0, 1]) AS p)"""

ROC_AUC_SQL = f"""WITH {EVENT_TUPLES_CTE},
pos AS (SELECT margin FROM evs WHERE label = 1), neg AS (SELECT margin FROM evs WHERE label = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
       (SELECT sum(CASE WHEN p.margin > n.margin THEN 1.0 WHEN p.margin = n.margin THEN 0.5 ELSE 0 END)
        FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       CAST((SELECT count(*) FROM pos) AS BIGINT) AS positives, CAST((SELECT count(*) FROM neg) AS BIGINT) AS negatives"""

PR_CURVE_SQL = f"""WITH {EVENT_TUPLES_CTE},
t AS (SELECT margin AS threshold, sum(label) AS p, sum(1 - label) AS n FROM evs GROUP BY margin),
c AS (SELECT threshold, sum(p) OVER (ORDER BY threshold DESC) AS tp, sum(n) OVER (ORDER BY threshold DESC) AS fp FROM t)
SELECT threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       tp / (SELECT sum(label) FROM evs) AS recall FROM c
UNION ALL SELECT NULL, 1.0, 0.0"""

ITEMS_CTE = """dedup AS (SELECT request_id, arg_min(body, received_at) AS body FROM scoring_requests GROUP BY request_id),
items AS (
  SELECT d.request_id, u.pos - 1 AS item_pos, u.item FROM dedup d,
  LATERAL (SELECT unnest(CASE WHEN json_type(try_cast(d.body AS JSON)) = 'ARRAY' THEN CAST(json_extract(d.body, '$[*]') AS JSON[])
                              WHEN json_type(try_cast(d.body AS JSON)) = 'OBJECT' THEN [d.body::JSON] END) AS item,
                  generate_subscripts(CASE WHEN json_type(try_cast(d.body AS JSON)) = 'ARRAY' THEN CAST(json_extract(d.body, '$[*]') AS JSON[])
                              WHEN json_type(try_cast(d.body AS JSON)) = 'OBJECT' THEN [d.body::JSON] END, 1) AS pos) u),
parsed AS (
  SELECT request_id, item_pos, json_type(item) = 'OBJECT' AS is_obj,
         CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(json_extract(item, '$.price') AS DOUBLE)
              WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.price') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(item, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.brand') <> 'NULL' THEN json_extract_string(item, '$.brand') END AS brand,
         CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.category') <> 'NULL' THEN json_extract_string(item, '$.category') END AS category
  FROM items),
valid_items AS (
  SELECT p.request_id, p.item_pos, (p.price - (SELECT pm FROM params)) / (SELECT ps FROM params) AS z,
         fb.slot AS bslot, fc.slot AS cslot
  FROM parsed p
  LEFT JOIN feature_slots fb ON fb.feature = 'brand_' || lower(coalesce(p.brand, 'desconocido'))
  LEFT JOIN feature_slots fc ON fc.feature = 'category_code_' || lower(coalesce(p.category, 'desconocido'))
  WHERE p.is_obj AND p.price IS NOT NULL)"""

REQUEST_FEATURE_VECTORS_SQL = f"""WITH {MODEL_CTES}, {ITEMS_CTE}
SELECT request_id, item_pos::INTEGER AS item_pos, 0 AS slot, z AS value FROM valid_items
UNION ALL SELECT request_id, item_pos::INTEGER, bslot, 1.0 FROM valid_items WHERE bslot IS NOT NULL
UNION ALL SELECT request_id, item_pos::INTEGER, cslot, 1.0 FROM valid_items WHERE cslot IS NOT NULL"""

SCORE_REQUEST_BATCH_SQL = f"""WITH {MODEL_CTES}, {ITEMS_CTE},
scored AS ({_margin_sql("valid_items", "valid_items.z", "valid_items.bslot", "valid_items.cslot",
                        "valid_items.request_id, valid_items.item_pos")}),
per_item AS (
  SELECT p.request_id, p.item_pos, s.margin, (p.is_obj AND p.price IS NOT NULL) AS ok
  FROM parsed p LEFT JOIN scored s ON s.request_id = p.request_id AND s.item_pos = p.item_pos),
agg AS (
  SELECT request_id, list(CASE WHEN margin IS NULL THEN NULL ELSE (margin > 0)::INTEGER END ORDER BY item_pos) AS predictions,
         list(margin ORDER BY item_pos) AS margins, bool_and(ok) AS all_ok
  FROM per_item GROUP BY request_id)
SELECT d.request_id,
       CASE WHEN json_type(try_cast(d.body AS JSON)) IN ('ARRAY', 'OBJECT') THEN coalesce(a.predictions, []::INTEGER[]) END AS predictions,
       CASE WHEN json_type(try_cast(d.body AS JSON)) IN ('ARRAY', 'OBJECT') THEN coalesce(a.margins, []::DOUBLE[]) END AS margins,
       CASE WHEN json_type(try_cast(d.body AS JSON)) NOT IN ('ARRAY', 'OBJECT') OR try_cast(d.body AS JSON) IS NULL THEN 'bad_body'
            WHEN NOT coalesce(a.all_ok, true) THEN 'bad_item' END AS error
FROM dedup d LEFT JOIN agg a USING (request_id)"""

RELOAD_STORED_MODEL_SQL = f"""WITH {MODEL_CTES}
SELECT v.sv_id, v.dual_coef, v.price_scaled,
       coalesce((SELECT list(f.feature ORDER BY f.slot) FROM feature_slots f WHERE list_contains(v.flag_slots, f.slot)), []::VARCHAR[]) AS flag_features,
       (SELECT g FROM params) AS gamma, (SELECT b FROM params) AS intercept
FROM support_vectors v"""

PARSE_SCORING_REQUESTS_SQL = """
WITH items AS (
  SELECT r.request_id, r.received_at, u.pos - 1 AS item_pos, u.item FROM scoring_requests r,
  LATERAL (SELECT unnest(CASE WHEN json_type(try_cast(r.body AS JSON)) = 'ARRAY' THEN CAST(json_extract(r.body, '$[*]') AS JSON[])
                              WHEN json_type(try_cast(r.body AS JSON)) = 'OBJECT' THEN [r.body::JSON] END) AS item,
                  generate_subscripts(CASE WHEN json_type(try_cast(r.body AS JSON)) = 'ARRAY' THEN CAST(json_extract(r.body, '$[*]') AS JSON[])
                              WHEN json_type(try_cast(r.body AS JSON)) = 'OBJECT' THEN [r.body::JSON] END, 1) AS pos) u),
parsed AS (
  SELECT request_id, received_at, item_pos, json_type(item) = 'OBJECT' AS is_obj,
         CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(json_extract(item, '$.price') AS DOUBLE)
              WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.price') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(item, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.brand') <> 'NULL' THEN json_extract_string(item, '$.brand') END AS brand,
         CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.category') <> 'NULL' THEN json_extract_string(item, '$.category') END AS category
  FROM items)
SELECT request_id, received_at, CAST(item_pos AS INTEGER) AS item_pos, price, brand, category,
       coalesce(is_obj AND price IS NOT NULL, false) AS valid
FROM parsed"""

CLASSIFICATION_REPORT_SQL = f"""WITH {EVENT_TUPLES_CTE},
c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS c00, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS c01,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS c10, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS c11 FROM evs),
k AS (SELECT *, CASE WHEN c00 + c10 = 0 THEN 0 ELSE c00 / (c00 + c10) END AS p0, CASE WHEN c00 + c01 = 0 THEN 0 ELSE c00 / (c00 + c01) END AS r0,
             CASE WHEN c11 + c01 = 0 THEN 0 ELSE c11 / (c11 + c01) END AS p1, CASE WHEN c11 + c10 = 0 THEN 0 ELSE c11 / (c11 + c10) END AS r1,
             c00 + c01 AS s0, c10 + c11 AS s1, c00 + c01 + c10 + c11 AS t FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT '0' AS row, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN t = 0 THEN 0 ELSE (c00 + c11) / t END, t FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, t FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN t = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / t END,
       CASE WHEN t = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / t END, CASE WHEN t = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / t END, t FROM f"""

ROC_CURVE_SQL = f"""WITH {EVENT_TUPLES_CTE},
t AS (SELECT margin AS threshold, sum(label) AS p, sum(1 - label) AS n FROM evs GROUP BY margin),
c AS (SELECT threshold, sum(p) OVER (ORDER BY threshold DESC) AS tp, sum(n) OVER (ORDER BY threshold DESC) AS fp FROM t),
d AS (SELECT *, lag(tp) OVER w AS ptp, lead(tp) OVER w AS ntp, lag(fp) OVER w AS pfp, lead(fp) OVER w AS nfp
      FROM c WINDOW w AS (ORDER BY threshold DESC)),
kept AS (SELECT threshold, tp, fp FROM d WHERE ptp IS NULL OR ntp IS NULL OR ptp - 2 * tp + ntp <> 0 OR pfp - 2 * fp + nfp <> 0
         UNION ALL SELECT 'Infinity'::DOUBLE, 0, 0)
SELECT CAST(row_number() OVER (ORDER BY threshold DESC) - 1 AS INTEGER) AS pos, threshold,
       fp / (SELECT sum(1 - label) FROM evs) AS fpr, tp / (SELECT sum(label) FROM evs) AS tpr FROM kept"""
