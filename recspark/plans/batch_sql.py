"""Reference SQL (DuckDB dialect) for the jobs in :mod:`recspark.plans.batch`.

Each constant states, over the input tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare the rows. Test parameters are written in: serving day 2025-10-30,
as-of day 2025-11-10, model TopCTR, list length 5 for the top-n job and the
instant 2025-11-01 00:00 UTC for changed days.
"""

# Shared prelude: the active list, and both logs of active advertisers with
# the serving day taken from the date= folder of each row's file.
_PRELUDE = r"""
WITH active AS (
  SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL
),
ads AS (
  SELECT a.*, TRY_CAST(regexp_extract(a.file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) + 1 AS sday
  FROM ads_views a WHERE a.advertiser_id IN (SELECT advertiser_id FROM active)
),
views AS (
  SELECT v.*, TRY_CAST(regexp_extract(v.file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) + 1 AS sday
  FROM product_views v WHERE v.advertiser_id IN (SELECT advertiser_id FROM active)
),
ad_counts AS (
  SELECT sday AS date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impression,
         count(*) FILTER (WHERE type = 'click') AS click
  FROM ads WHERE product_id IS NOT NULL AND type IS NOT NULL
  GROUP BY ALL
),
scores AS (
  SELECT date, advertiser_id, product_id, click, impression, click::DOUBLE / impression AS ctr
  FROM ad_counts WHERE impression > 0
),
view_counts AS (
  SELECT sday AS date, advertiser_id, product_id, count(*) AS views
  FROM views WHERE product_id IS NOT NULL GROUP BY ALL
),
ctr_lists AS (
  SELECT advertiser_id, product_id, 'TopCTR' AS model, rank, date FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id) AS INTEGER) AS rank
    FROM scores) WHERE rank <= 20
),
view_ranks AS (
  SELECT date, advertiser_id, product_id, views,
         CAST(row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank
  FROM view_counts
),
product_lists AS (
  SELECT advertiser_id, product_id, 'TopProduct' AS model, rank, date FROM view_ranks WHERE rank <= 20
),
lists AS (
  SELECT advertiser_id, model, product_id, rank, date FROM ctr_lists
  UNION ALL
  SELECT advertiser_id, model, product_id, rank, date FROM product_lists
),
busiest AS (
  SELECT advertiser_id FROM recommendations GROUP BY advertiser_id
  ORDER BY count(*) DESC, advertiser_id LIMIT 1
),
runnable AS (
  SELECT folder_date + 1 AS date FROM landed_files GROUP BY folder_date
  HAVING count(*) FILTER (WHERE log = 'ads_views') > 0 AND count(*) FILTER (WHERE log = 'product_views') > 0
)
"""

ACTIVE_ADVERTISERS_SQL = _PRELUDE + "SELECT advertiser_id FROM active"

FILTER_ACTIVE_ADS_SQL = _PRELUDE + """
SELECT advertiser_id, product_id, type, date, file_path, file_time FROM ads"""

FILTER_ACTIVE_PRODUCT_VIEWS_SQL = _PRELUDE + """
SELECT advertiser_id, product_id, date, file_path, file_time FROM views"""

COUNT_AD_EVENTS_SQL = _PRELUDE + """
SELECT sday AS date, advertiser_id, product_id, type, count(*) AS events
FROM ads WHERE product_id IS NOT NULL AND type IS NOT NULL GROUP BY ALL"""

PIVOT_AD_EVENTS_SQL = _PRELUDE + "SELECT date, advertiser_id, product_id, impression, click FROM ad_counts"

CTR_SCORES_SQL = _PRELUDE + "SELECT * FROM scores"

COUNT_PRODUCT_VIEWS_SQL = _PRELUDE + "SELECT * FROM view_counts"

TOP_CTR_SQL = _PRELUDE + "SELECT * FROM ctr_lists"

TOP_PRODUCT_SQL = _PRELUDE + "SELECT * FROM product_lists"

UNION_MODELS_SQL = _PRELUDE + "SELECT * FROM lists"

RANK_WITHIN_ADVERTISER_SQL = _PRELUDE + "SELECT * FROM view_ranks"

TOP_N_PER_ADVERTISER_SQL = _PRELUDE + "SELECT * FROM view_ranks WHERE rank <= 5"

SORT_BY_SCORE_SQL = _PRELUDE + """
SELECT *, row_number() OVER (ORDER BY date, advertiser_id, ctr DESC, product_id) AS position FROM scores"""

UPSERT_RECOMMENDATIONS_SQL = _PRELUDE + """
SELECT r.advertiser_id, r.model, r.product_id, r.rank, r.date FROM recommendations r
WHERE NOT EXISTS (
  SELECT 1 FROM lists l WHERE l.advertiser_id = r.advertiser_id AND l.model = r.model
    AND l.date = r.date AND l.rank = r.rank)
UNION ALL
SELECT advertiser_id, model, product_id, rank, date FROM lists"""

RUN_AUDIT_COUNTS_SQL = _PRELUDE + r""",
days AS (
  SELECT folder_date + 1 AS date,
         count(*) FILTER (WHERE log = 'ads_views') > 0 AND count(*) FILTER (WHERE log = 'product_views') > 0 AS runnable
  FROM landed_files GROUP BY folder_date
),
ads_all AS (
  SELECT TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) + 1 AS date,
         count(*) AS ads_rows,
         count(*) FILTER (WHERE advertiser_id IN (SELECT advertiser_id FROM active)) AS ads_active_rows
  FROM ads_views GROUP BY 1
),
views_all AS (
  SELECT TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) + 1 AS date,
         count(*) AS product_view_rows,
         count(*) FILTER (WHERE advertiser_id IN (SELECT advertiser_id FROM active)) AS product_view_active_rows
  FROM product_views GROUP BY 1
),
written AS (SELECT date, count(*) AS n FROM lists GROUP BY date)
SELECT d.date, (SELECT count(*) FROM active) AS active_advertisers,
       coalesce(a.ads_rows, 0) AS ads_rows, coalesce(a.ads_active_rows, 0) AS ads_active_rows,
       coalesce(v.product_view_rows, 0) AS product_view_rows,
       coalesce(v.product_view_active_rows, 0) AS product_view_active_rows,
       CASE WHEN d.runnable THEN coalesce(w.n, 0) ELSE 0 END AS rows_written
FROM days d LEFT JOIN ads_all a USING (date) LEFT JOIN views_all v USING (date) LEFT JOIN written w USING (date)"""

MISSING_LOG_DAYS_SQL = r"""
WITH cal AS (
  SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS log_date FROM landed_files
),
grid AS (SELECT log_date, log FROM cal, (VALUES ('ads_views'), ('product_views')) t(log)),
files AS (SELECT log, folder_date AS log_date, count(*) AS n FROM landed_files GROUP BY ALL),
rows_ AS (
  SELECT 'ads_views' AS log, TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS log_date, count(*) AS n FROM ads_views GROUP BY ALL
  UNION ALL
  SELECT 'product_views', TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE), count(*) FROM product_views GROUP BY ALL
)
SELECT g.log_date + 1 AS date, g.log,
       CASE WHEN f.n IS NULL THEN 'missing' ELSE 'empty' END AS problem
FROM grid g LEFT JOIN files f USING (log, log_date) LEFT JOIN rows_ r USING (log, log_date)
WHERE f.n IS NULL OR r.n IS NULL"""

LATE_LOG_FILES_SQL = """
SELECT file_path, log, folder_date, file_time,
       (epoch_us(file_time) - epoch_us(((folder_date + 1)::TIMESTAMP + INTERVAL 3 HOUR) AT TIME ZONE 'UTC')) / 3600000000.0 AS hours_late
FROM landed_files
WHERE epoch_us(file_time) > epoch_us(((folder_date + 1)::TIMESTAMP + INTERVAL 3 HOUR) AT TIME ZONE 'UTC')"""

CHANGED_SERVING_DAYS_SQL = """
SELECT folder_date + 1 AS date, count(*) AS new_files FROM landed_files
WHERE epoch_us(file_time) > epoch_us(TIMESTAMPTZ '2025-11-01 00:00:00+00')
GROUP BY 1"""

LOG_QUALITY_REPORT_SQL = r"""
WITH rows_ AS (
  SELECT 'ads_views' AS log, TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS log_date,
         advertiser_id, product_id, (type IS NULL OR type NOT IN ('impression', 'click')) AS other, date AS fdate
  FROM ads_views
  UNION ALL
  SELECT 'product_views', TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE),
         advertiser_id, product_id, false, date FROM product_views
)
SELECT log, log_date, count(*) AS rows,
       count(*) FILTER (WHERE advertiser_id IS NULL) AS null_advertiser,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product,
       count(*) FILTER (WHERE other) AS other_type,
       count(*) FILTER (WHERE fdate IS NULL) AS date_missing,
       count(*) FILTER (WHERE fdate IS NOT NULL AND fdate <> log_date) AS date_mismatch
FROM rows_ GROUP BY ALL"""

VALIDATE_LANDED_FILES_SQL = """
WITH d AS (
  SELECT *, string_split(header, ',') AS names,
         CASE log WHEN 'ads_views' THEN ['advertiser_id', 'product_id', 'type', 'date']
                  ELSE ['advertiser_id', 'product_id', 'date'] END AS declared
  FROM landed_files
)
SELECT file_path, log, folder_date, header,
  CASE WHEN header IS NULL THEN 'missing_columns'
       WHEN list_sort(names) = list_sort(declared) THEN 'reordered'
       WHEN len(list_filter(declared, lambda x: NOT list_contains(names, x))) > 0
            AND len(list_filter(names, lambda x: NOT list_contains(declared, x))) = 0 THEN 'missing_columns'
       ELSE 'unexpected_columns' END AS problem
FROM d WHERE header IS NULL OR names <> declared"""

RECONCILE_STORE_SQL = _PRELUDE + """,
days AS (SELECT date FROM runnable WHERE date IN (SELECT date FROM recommendations)),
s AS (SELECT * FROM recommendations WHERE date IN (SELECT date FROM days)),
c AS (SELECT * FROM lists WHERE date IN (SELECT date FROM days))
SELECT coalesce(s.advertiser_id, c.advertiser_id) AS advertiser_id, coalesce(s.model, c.model) AS model,
       coalesce(s.date, c.date) AS date, coalesce(s.rank, c.rank) AS rank,
       s.product_id AS stored_product, c.product_id AS computed_product
FROM s FULL OUTER JOIN c ON s.advertiser_id = c.advertiser_id AND s.model = c.model AND s.date = c.date AND s.rank = c.rank
WHERE s.product_id IS DISTINCT FROM c.product_id"""

ADVERTISERS_WITHOUT_LISTS_SQL = _PRELUDE + """,
days AS (SELECT DISTINCT folder_date + 1 AS date FROM landed_files),
grid AS (SELECT d.date, a.advertiser_id, m.model FROM days d, active a, (VALUES ('TopCTR'), ('TopProduct')) m(model)),
has AS (
  SELECT DISTINCT sday AS date, advertiser_id, 'TopCTR' AS model FROM ads WHERE product_id IS NOT NULL AND type = 'impression'
  UNION
  SELECT DISTINCT sday, advertiser_id, 'TopProduct' FROM views WHERE product_id IS NOT NULL
)
SELECT g.date, g.advertiser_id, g.model FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM has h WHERE h.date = g.date AND h.advertiser_id = g.advertiser_id AND h.model = g.model)"""

RECOMMENDATION_COUNT_SQL = "SELECT count(*) AS total FROM recommendations"

STATS_GLOBAL_SQL = """
SELECT count(*) AS total_recommendations, count(DISTINCT advertiser_id) AS distinct_advertisers,
       count(DISTINCT date) AS distinct_dates, max(date) AS latest_date FROM recommendations"""

STATS_BY_MODEL_SQL = "SELECT model, count(*) AS total FROM recommendations GROUP BY model ORDER BY model"

STATS_SQL = """
SELECT g.*, coalesce((SELECT list({'model': model, 'total': total} ORDER BY model)
                      FROM (SELECT model, count(*) AS total FROM recommendations GROUP BY model)), []) AS by_model
FROM (SELECT count(*) AS total_recommendations, count(DISTINCT advertiser_id) AS distinct_advertisers,
             count(DISTINCT date) AS distinct_dates, max(date) AS latest_date FROM recommendations) g"""

DUPLICATE_PRODUCTS_IN_LISTS_SQL = """
SELECT advertiser_id, model, date, product_id, count(*) AS occurrences, list(rank ORDER BY rank) AS ranks
FROM recommendations GROUP BY ALL HAVING count(*) >= 2"""

LOOKUP_RECOMMENDATIONS_SQL = _PRELUDE + """
SELECT product_id, rank FROM recommendations
WHERE advertiser_id = (SELECT advertiser_id FROM busiest) AND model = 'TopCTR' AND date = DATE '2025-11-10'
ORDER BY rank"""

RECOMMENDATION_HISTORY_SQL = _PRELUDE + """
SELECT date, model, product_id, rank FROM recommendations
WHERE advertiser_id = (SELECT advertiser_id FROM busiest) AND date >= DATE '2025-11-10' - 7
ORDER BY date DESC, rank, model"""

CURRENT_LISTS_EXPORT_SQL = """
SELECT advertiser_id, model, product_id, rank FROM recommendations WHERE date = DATE '2025-11-10'"""

HISTORY_ALL_ADVERTISERS_SQL = """
SELECT advertiser_id, date, model, product_id, rank FROM recommendations WHERE date >= DATE '2025-11-10' - 7"""

LAND_RAW_LOGS_SQL = r"""
SELECT 'ads_views' AS log, advertiser_id, product_id, type,
       TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS log_date FROM ads_views
UNION ALL
SELECT 'product_views', advertiser_id, product_id, NULL,
       TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) FROM product_views"""

MODEL_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT date, advertiser_id, model, product_id FROM recommendations)
SELECT date, advertiser_id,
       count(DISTINCT product_id) FILTER (WHERE model = 'TopCTR') AS top_ctr_products,
       count(DISTINCT product_id) FILTER (WHERE model = 'TopProduct') AS top_product_products,
       (SELECT count(*) FROM p a JOIN p b ON a.product_id = b.product_id AND a.date = b.date
          AND a.advertiser_id = b.advertiser_id AND a.model = 'TopCTR' AND b.model = 'TopProduct'
        WHERE a.date = p.date AND a.advertiser_id = p.advertiser_id) AS shared_products
FROM p GROUP BY date, advertiser_id"""

LIST_CHANGES_BETWEEN_DAYS_SQL = """
WITH p AS (SELECT DISTINCT advertiser_id, model, date, product_id FROM recommendations),
l AS (SELECT DISTINCT advertiser_id, model, date FROM p)
SELECT t.advertiser_id, t.model, t.date,
  (SELECT count(*) FROM p x WHERE x.advertiser_id = t.advertiser_id AND x.model = t.model AND x.date = t.date
     AND EXISTS (SELECT 1 FROM p y WHERE y.advertiser_id = x.advertiser_id AND y.model = x.model AND y.date = x.date - 1 AND y.product_id = x.product_id)) AS kept,
  (SELECT count(*) FROM p x WHERE x.advertiser_id = t.advertiser_id AND x.model = t.model AND x.date = t.date
     AND NOT EXISTS (SELECT 1 FROM p y WHERE y.advertiser_id = x.advertiser_id AND y.model = x.model AND y.date = x.date - 1 AND y.product_id = x.product_id)) AS added,
  (SELECT count(*) FROM p y WHERE y.advertiser_id = t.advertiser_id AND y.model = t.model AND y.date = t.date - 1
     AND NOT EXISTS (SELECT 1 FROM p x WHERE x.advertiser_id = y.advertiser_id AND x.model = y.model AND x.date = t.date AND x.product_id = y.product_id)) AS dropped
FROM l t
WHERE EXISTS (SELECT 1 FROM l b WHERE b.advertiser_id = t.advertiser_id AND b.model = t.model AND b.date = t.date - 1)"""

LISTS_PER_DAY_SQL = """
SELECT date, model, count(*) AS rows, count(DISTINCT advertiser_id) AS advertisers
FROM recommendations GROUP BY date, model"""

# Both logs in one shape, with the log day from each row's folder.
_TRAFFIC = r"""
WITH traffic AS (
  SELECT TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS log_date,
         advertiser_id, product_id, coalesce((type = 'impression')::INT, 0) AS impression, coalesce((type = 'click')::INT, 0) AS click, 0 AS viewed
  FROM ads_views
  UNION ALL
  SELECT TRY_CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE),
         advertiser_id, product_id, 0, 0, 1
  FROM product_views
),
active AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)
"""

ADVERTISER_REPORT_SQL = _TRAFFIC + """,
days AS (SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS log_date FROM landed_files),
daily AS (
  SELECT d.log_date, a.advertiser_id, coalesce(sum(impression), 0)::BIGINT AS impressions,
         coalesce(sum(click), 0)::BIGINT AS clicks, coalesce(sum(viewed), 0)::BIGINT AS views
  FROM days d CROSS JOIN active a LEFT JOIN traffic t ON t.log_date = d.log_date AND t.advertiser_id = a.advertiser_id
  GROUP BY ALL
)
SELECT x.log_date, x.advertiser_id, any_value(x.impressions), any_value(x.clicks), any_value(x.clicks / nullif(x.impressions, 0)), any_value(x.views),
       sum(w.impressions)::BIGINT, sum(w.clicks)::BIGINT, sum(w.clicks) / nullif(sum(w.impressions), 0), sum(w.views)::BIGINT
FROM daily x JOIN daily w ON w.advertiser_id = x.advertiser_id AND w.log_date BETWEEN x.log_date - 6 AND x.log_date
GROUP BY x.log_date, x.advertiser_id"""

PRODUCT_CATALOG_SQL = _TRAFFIC + """,
ids AS (SELECT advertiser_id, product_id FROM traffic UNION SELECT advertiser_id, product_id FROM recommendations),
seen AS (
  SELECT advertiser_id, product_id, min(log_date) AS first_seen, max(log_date) AS last_seen,
         sum(impression)::BIGINT AS impressions, sum(click)::BIGINT AS clicks, sum(viewed)::BIGINT AS views
  FROM traffic GROUP BY ALL
),
listed AS (
  SELECT advertiser_id, product_id, count(DISTINCT date) FILTER (WHERE model = 'TopCTR') AS ctr_days,
         count(DISTINCT date) FILTER (WHERE model = 'TopProduct') AS product_days
  FROM recommendations GROUP BY ALL
)
SELECT advertiser_id, product_id, first_seen, last_seen, coalesce(impressions, 0), coalesce(clicks, 0), clicks / nullif(impressions, 0),
       coalesce(views, 0), coalesce(ctr_days, 0), coalesce(product_days, 0)
FROM ids LEFT JOIN seen USING (advertiser_id, product_id) LEFT JOIN listed USING (advertiser_id, product_id)
WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL"""

SERVING_SNAPSHOT_SQL = """
WITH past AS (
  SELECT *, max(date) OVER (PARTITION BY advertiser_id, model) AS latest FROM recommendations
  WHERE date <= DATE '2025-11-10' AND advertiser_id IN (SELECT advertiser_id FROM advertisers)
),
once AS (SELECT advertiser_id, model, product_id, date, min(rank) AS place FROM past WHERE date = latest GROUP BY ALL)
SELECT advertiser_id, model, row_number() OVER (PARTITION BY advertiser_id, model ORDER BY place, product_id)::INT, product_id, date FROM once"""

BACKTEST_MODELS_SQL = _TRAFFIC + """,
used AS (SELECT * FROM traffic WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM active)),
both_logs AS (SELECT folder_date AS day FROM landed_files GROUP BY 1 HAVING count(DISTINCT log) = 2),
runs AS (
  SELECT a.day AS date, w AS lookback_days FROM both_logs a JOIN both_logs b ON b.day = a.day - 1 CROSS JOIN (VALUES (1), (7)) AS v(w)
),
pooled AS (
  SELECT date, lookback_days, advertiser_id, product_id, sum(impression) AS i, sum(click) AS c, sum(viewed) AS v
  FROM runs JOIN used ON log_date BETWEEN date - lookback_days AND date - 1 GROUP BY ALL
),
scores AS (
  SELECT date, lookback_days, advertiser_id, product_id, 'TopCTR' AS model, c / i AS score FROM pooled WHERE i > 0
  UNION ALL
  SELECT date, lookback_days, advertiser_id, product_id, 'TopProduct', v FROM pooled WHERE v > 0
),
lists AS (
  SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY date, lookback_days, model, advertiser_id ORDER BY score DESC, product_id) <= 20
),
served AS (SELECT log_date AS date, advertiser_id, product_id, sum(click) AS clicks, sum(viewed) AS views FROM used GROUP BY ALL),
hits AS (
  SELECT date, model, lookback_days, count(*) AS list_rows, coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(views), 0)::BIGINT AS views
  FROM lists LEFT JOIN served USING (date, advertiser_id, product_id) GROUP BY ALL
),
totals AS (SELECT date, sum(clicks)::BIGINT AS all_clicks, sum(views)::BIGINT AS all_views FROM served GROUP BY date)
SELECT date, model, lookback_days, coalesce(list_rows, 0), coalesce(all_clicks, 0), coalesce(clicks, 0), coalesce(clicks, 0) / nullif(all_clicks, 0),
       coalesce(all_views, 0), coalesce(views, 0), coalesce(views, 0) / nullif(all_views, 0)
FROM runs CROSS JOIN (VALUES ('TopCTR'), ('TopProduct')) AS m(model)
LEFT JOIN hits USING (date, model, lookback_days) LEFT JOIN totals USING (date)"""


# Impressions and clicks of active advertisers' products, per log day, where shown at least once.
_SHOWN = _TRAFFIC + """,
shown AS (
  SELECT log_date, advertiser_id, product_id, sum(impression)::BIGINT AS impressions, sum(click)::BIGINT AS clicks
  FROM traffic WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM active)
  GROUP BY ALL HAVING sum(impression) > 0
)
"""

SHRUNKEN_CTR_LISTS_SQL = _TRAFFIC + """,
counts AS (
  SELECT advertiser_id, product_id, sum(impression)::BIGINT AS i, sum(click)::BIGINT AS c FROM traffic
  WHERE product_id IS NOT NULL AND log_date < DATE '2025-12-01' AND advertiser_id IN (SELECT advertiser_id FROM active)
  GROUP BY ALL HAVING sum(impression) > 0
),
expected AS (SELECT *, sum(c) OVER a / sum(i) OVER a AS m, sum(c) OVER a / sum(i) OVER a * i AS e FROM counts WINDOW a AS (PARTITION BY advertiser_id)),
prior AS (SELECT sum((c - e) ** 2 - e) / nullif(sum(e ** 2), 0) AS v FROM expected),
scored AS (SELECT advertiser_id, product_id, i, c, CASE WHEN v > 0 THEN m * (c + 1 / v) / (e + 1 / v) ELSE m END AS ctr FROM expected CROSS JOIN prior)
SELECT DATE '2025-12-01', advertiser_id, row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id)::INT AS rank, product_id, i, c, ctr
FROM scored QUALIFY rank <= 20"""

CLICK_SPIKES_SQL = _SHOWN + """,
whole AS (SELECT *, sum(impressions) OVER p AS n, sum(clicks) OVER p AS all_clicks FROM shown WINDOW p AS (PARTITION BY advertiser_id, product_id)),
terms AS (
  SELECT *, unnest(generate_series(clicks::BIGINT, all_clicks::BIGINT)) AS k FROM whole WHERE clicks > 0
),
chances AS (
  SELECT log_date, advertiser_id, product_id, impressions, clicks, all_clicks * impressions / n AS expected,
         CASE WHEN any_value(impressions) = any_value(n) THEN 1 ELSE sum(exp(lgamma(all_clicks + 1) - lgamma(k + 1) - lgamma(all_clicks - k + 1)
           + k * ln(impressions / n) + (all_clicks - k) * ln(1 - impressions / nullif(n, impressions)))) END AS p
  FROM terms GROUP BY log_date, advertiser_id, product_id, impressions, clicks, all_clicks, n
),
-- Chances that are equal but for rounding count as one.
shares AS (SELECT *, round(p, 12) AS near, p * count(*) OVER () / count(*) OVER (ORDER BY round(p, 12)) AS share FROM chances),
corrected AS (SELECT *, least(1, min(share) OVER (ORDER BY near RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS q FROM shares)
SELECT log_date, advertiser_id, product_id, impressions, clicks, expected, p, q, q <= 0.05 FROM corrected"""

DECAYED_VIEW_SCORES_SQL = _TRAFFIC + """,
scores AS (
  SELECT advertiser_id, product_id, round(sum(0.5::DOUBLE ** ((DATE '2025-11-30' - log_date) / 7)), 9) AS score FROM traffic
  WHERE viewed = 1 AND product_id IS NOT NULL AND log_date < DATE '2025-12-01' AND advertiser_id IN (SELECT advertiser_id FROM active)
  GROUP BY ALL
)
SELECT DATE '2025-12-01', advertiser_id, product_id, score, row_number() OVER (PARTITION BY advertiser_id ORDER BY score DESC, product_id)::INT FROM scores"""

# Exact counts; the job's are the same for advertisers with fewer than 2,000 views in four weeks.
TRAILING_TOP_PRODUCTS_SQL = _TRAFFIC + """,
daily AS (
  SELECT log_date, advertiser_id, product_id, count(*) AS views FROM traffic
  WHERE viewed = 1 AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM active) GROUP BY ALL
),
days AS (SELECT DISTINCT log_date + 1 AS date FROM daily WHERE log_date IS NOT NULL),
counts AS (
  SELECT date, advertiser_id, product_id, sum(views)::BIGINT AS views FROM days JOIN daily ON log_date BETWEEN date - 28 AND date - 1 GROUP BY ALL
)
SELECT date, advertiser_id, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id)::INT AS rank, product_id, views,
       (sum(views) OVER (PARTITION BY date, advertiser_id))::BIGINT
FROM counts QUALIFY rank <= 20"""

LIST_HISTORY_INTERVALS_SQL = """
WITH runs AS (
  SELECT *, date - row_number() OVER (PARTITION BY advertiser_id, model, rank, product_id ORDER BY date)::INT AS run
  FROM (SELECT DISTINCT * FROM recommendations)
)
SELECT advertiser_id, model, rank, min(date), max(date), product_id, count(*) FROM runs GROUP BY advertiser_id, model, rank, product_id, run"""
