"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is a complete query over the input tables registered as views
under their own names (``requests_current``, ``label_map`` and so on). They
restate the jobs' definitions independently of the Spark code and serve as
its test oracles.
"""

# Shared definitions: the harmonized request table and the prepared corpus.
REQUESTS_CTE = r"""
WITH feeds AS (
  SELECT unique_key, created_date, closed_date, agency, problem, problem_detail, location_type,
         incident_zip, borough, latitude, longitude, status, resolution_description
  FROM requests_current
  UNION ALL
  SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, CAST(NULL AS VARCHAR),
         incident_zip, borough, latitude, longitude, status, resolution_description
  FROM requests_legacy
),
requests AS (
  SELECT unique_key,
         coalesce(try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'),
                  try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p')) AS created_date,
         coalesce(try_strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g'),
                  try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p')) AS closed_date,
         agency, problem, problem_detail, location_type, incident_zip, borough,
         try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
         status, resolution_description
  FROM feeds
),
stop_list AS (SELECT list(term) AS terms FROM stop_terms),
lemma_map AS (SELECT map(list(token), list(lemma)) AS m FROM lemma_pairs),
stripped AS (
  SELECT r.*, regexp_replace(problem, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS label_stripped
  FROM requests r
),
corpus AS (
  SELECT s.unique_key, s.created_date, s.closed_date, s.agency, s.problem, s.problem_detail, s.incident_zip,
         s.borough, s.latitude, s.longitude, s.status,
         coalesce(lm.canonical_label, s.label_stripped) AS label_canonical,
         list_transform(
           list_filter(regexp_split_to_array(lower(coalesce(s.problem_detail, '')), '[^a-z]+'),
                       lambda t: length(t) >= 3 AND NOT list_contains(sl.terms, t)),
           lambda t: coalesce(lem.m[t], t)) AS tokens,
         s.location_type, s.resolution_description
  FROM stripped s
  LEFT JOIN label_map lm ON lm.raw_label = lower(s.label_stripped)
  CROSS JOIN stop_list sl
  CROSS JOIN lemma_map lem
),
areas AS (
  SELECT unique_key, upper(left(lower(borough), 1)) || substr(lower(borough), 2) AS area,
         label_canonical, tokens, latitude, longitude
  FROM corpus
  WHERE lower(borough) IN ('northbank', 'eastmoor', 'harborside', 'westfield', 'southpoint')
),
top20 AS (
  SELECT label_canonical FROM (
    SELECT label_canonical, count(*) AS n FROM corpus WHERE len(tokens) >= 1 AND label_canonical IS NOT NULL
    GROUP BY 1 ORDER BY n DESC, label_canonical LIMIT 20)
),
classifier_rows AS (
  SELECT c.* FROM corpus c WHERE len(c.tokens) >= 1 AND c.label_canonical IN (SELECT label_canonical FROM top20)
),
top20_all AS (
  SELECT label_canonical FROM (
    SELECT label_canonical, count(*) AS n FROM corpus WHERE label_canonical IS NOT NULL
    GROUP BY 1 ORDER BY n DESC, label_canonical LIMIT 20)
),
regression_rows AS (
  SELECT unique_key, created_date, agency, borough, label_canonical, tokens,
         (epoch(date_trunc('second', closed_date)) - epoch(date_trunc('second', created_date))) / 3600.0 AS resolution_hours,
         CAST(hour(created_date) AS DOUBLE) AS hour_of_day,
         CAST(dayofweek(created_date) + 1 AS DOUBLE) AS day_of_week
  FROM corpus
  WHERE label_canonical IN (SELECT label_canonical FROM top20_all) AND len(tokens) >= 1
    AND created_date IS NOT NULL AND closed_date IS NOT NULL
),
valid_regression AS (
  SELECT unique_key, created_date, agency, borough, label_canonical, tokens, resolution_hours,
         ln(1 + resolution_hours) AS log_resolution_hours, hour_of_day, day_of_week
  FROM regression_rows WHERE resolution_hours > 0 AND resolution_hours < 8760
),
keyword_train AS (
  SELECT * FROM classifier_rows WHERE created_date IS NOT NULL AND created_date < TIMESTAMP '2024-01-01'
),
keyword_test AS (
  SELECT * FROM classifier_rows WHERE created_date IS NOT NULL AND created_date >= TIMESTAMP '2024-01-01'
),
keyword_sets AS (
  SELECT label_canonical, list(token) AS kw FROM (
    SELECT label_canonical, token,
           row_number() OVER (PARTITION BY label_canonical ORDER BY n DESC, token) AS rk
    FROM (SELECT label_canonical, token, count(*) AS n
          FROM (SELECT label_canonical, unnest(tokens) AS token FROM keyword_train) GROUP BY 1, 2)
  ) WHERE rk <= 3 GROUP BY 1
),
keyword_prio AS (
  SELECT t.label_canonical, coalesce(k.kw, []) AS kw,
         row_number() OVER (ORDER BY t.n DESC, t.label_canonical) AS prio
  FROM (SELECT label_canonical, count(*) AS n FROM keyword_train GROUP BY 1) t
  LEFT JOIN keyword_sets k USING (label_canonical)
),
keyword_pairs AS (
  SELECT unique_key, label_canonical, predicted FROM (
    SELECT t.unique_key, t.label_canonical, p.label_canonical AS predicted,
           row_number() OVER (PARTITION BY t.rid
                              ORDER BY len(list_intersect(list_distinct(t.tokens), p.kw)) DESC, p.prio) AS pick
    FROM (SELECT *, row_number() OVER () AS rid FROM keyword_test) t CROSS JOIN keyword_prio p
  ) WHERE pick = 1
),
labels_lr AS (
  SELECT label, sum(n_true) AS n_true, sum(n_pred) AS n_pred, sum(tp) AS tp FROM (
    SELECT label_canonical AS label, count(*) AS n_true, 0 AS n_pred,
           count(*) FILTER (WHERE label_canonical = predicted) AS tp FROM keyword_pairs GROUP BY 1
    UNION ALL
    SELECT predicted, 0, count(*), 0 FROM keyword_pairs GROUP BY 1) GROUP BY 1
),
per_label AS (
  SELECT label, n_true, n_pred, tp,
         CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS precision,
         CASE WHEN n_true > 0 THEN tp / n_true ELSE 0.0 END AS recall
  FROM labels_lr
),
per_label_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM per_label
),
median_train AS (SELECT * FROM valid_regression WHERE created_date < TIMESTAMP '2024-01-01'),
median_test AS (SELECT * FROM valid_regression WHERE created_date >= TIMESTAMP '2024-01-01'),
median_pairs AS (
  SELECT t.unique_key, t.label_canonical, t.resolution_hours,
         coalesce(m.med, (SELECT quantile_disc(resolution_hours, 0.5) FROM median_train)) AS predicted_hours
  FROM median_test t
  LEFT JOIN (SELECT label_canonical, quantile_disc(resolution_hours, 0.5) AS med FROM median_train GROUP BY 1) m
    USING (label_canonical)
)
"""

INGEST_REQUESTS_SQL = REQUESTS_CTE + """
SELECT unique_key, created_date, closed_date, agency, problem, problem_detail, location_type, incident_zip,
       borough, latitude, longitude, status, resolution_description, CAST(year(created_date) AS INTEGER) AS year
FROM requests
"""

LOAD_PAGES_SQL = """
SELECT unique_key, created_date, problem, borough FROM requests_current
WHERE status = 'Closed'
ORDER BY try_cast(unique_key AS DECIMAL(38, 0)) NULLS FIRST, unique_key NULLS FIRST, created_date NULLS FIRST,
         problem NULLS FIRST, borough NULLS FIRST
LIMIT 5000
"""

READ_DISTRICTS_SQL = """
SELECT boro_cd, CAST(p - 1 AS INTEGER) AS part, CAST(r - 1 AS INTEGER) AS ring, CAST(v - 1 AS INTEGER) AS vertex,
       coordinates[p][r][v][1] AS lon, coordinates[p][r][v][2] AS lat
FROM districts,
     LATERAL (SELECT unnest(range(1, len(coordinates) + 1)) AS p) ps,
     LATERAL (SELECT unnest(range(1, len(coordinates[p]) + 1)) AS r) rs,
     LATERAL (SELECT unnest(range(1, len(coordinates[p][r]) + 1)) AS v) vs
"""

PREPARE_CORPUS_SQL = REQUESTS_CTE + """
SELECT unique_key, created_date, closed_date, agency, problem, problem_detail, incident_zip, borough,
       latitude, longitude, status, label_canonical, tokens
FROM corpus
"""

TOKENIZE_DOCUMENTS_SQL = """
WITH stop_list AS (SELECT list(term) AS terms FROM stop_terms),
lemma_map AS (SELECT map(list(token), list(lemma)) AS m FROM lemma_pairs),
docs AS (
  SELECT d.doc_id, d.lang,
         list_transform(
           list_filter(regexp_split_to_array(lower(coalesce(d.text, '')), '[^a-z]+'),
                       lambda t: length(t) >= 3 AND NOT list_contains(sl.terms, t)),
           lambda t: coalesce(lem.m[t], t)) AS tokens
  FROM documents d CROSS JOIN stop_list sl CROSS JOIN lemma_map lem
)
SELECT doc_id, lang, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM docs
"""

_LIFT_TAIL = """
, pairs AS (SELECT grp, unnest(tokens) AS term FROM grouped),
counts AS (SELECT grp, term, count(*) AS tf FROM pairs GROUP BY grp, term),
g AS (SELECT grp, sum(tf) AS c_g FROM counts GROUP BY ALL),
t AS (SELECT term, sum(tf) AS c_t FROM counts GROUP BY ALL),
total AS (SELECT sum(tf) AS c FROM counts),
scored AS (
  SELECT counts.grp, counts.term, counts.tf, (counts.tf / g.c_g) / (t.c_t / total.c) AS lift
  FROM counts JOIN g ON counts.grp IS NOT DISTINCT FROM g.grp JOIN t USING (term) CROSS JOIN total
  WHERE counts.tf >= {floor}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY grp ORDER BY round(lift, 6) DESC, tf DESC, term) AS rk FROM scored
)
"""

DOCUMENT_TERM_LIFT_SQL = (
    TOKENIZE_DOCUMENTS_SQL.replace("SELECT doc_id, lang, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM docs", "")
    + ", grouped AS (SELECT lang AS grp, tokens FROM docs)"
    + _LIFT_TAIL.format(floor=5)
    + "SELECT grp, term, CAST(tf AS BIGINT) AS tf, lift, CAST(rk AS INTEGER) AS rk FROM ranked WHERE rk <= 15\n"
)

USABLE_ROWS_SQL = REQUESTS_CTE + """
SELECT unique_key, label_canonical, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM corpus WHERE len(tokens) >= 2
"""

KEEP_TOP_LABELS_SQL = REQUESTS_CTE + """
SELECT unique_key, created_date, label_canonical, tokens FROM classifier_rows
"""

REGRESSION_INPUT_SQL = REQUESTS_CTE + """
SELECT unique_key, created_date, agency, borough, label_canonical, tokens, resolution_hours, log_resolution_hours,
       hour_of_day, day_of_week
FROM valid_regression
"""

NORMALIZE_AREA_SQL = REQUESTS_CTE + """
SELECT unique_key, area, label_canonical, tokens, latitude, longitude FROM areas
"""

CANONICALIZATION_REPORT_SQL = REQUESTS_CTE + """
, raw AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, problem NULLS LAST) AS INTEGER) AS rnk, problem AS raw_label,
         n AS raw_count
  FROM (SELECT problem, count(*) AS n FROM corpus GROUP BY 1)
),
canon AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, label_canonical NULLS LAST) AS INTEGER) AS rnk,
         label_canonical AS canonical_label, n AS canonical_count
  FROM (SELECT label_canonical, count(*) AS n FROM corpus GROUP BY 1)
),
d AS (
  SELECT count(DISTINCT problem) + max(CASE WHEN problem IS NULL THEN 1 ELSE 0 END) AS distinct_raw,
         count(DISTINCT label_canonical) + max(CASE WHEN label_canonical IS NULL THEN 1 ELSE 0 END) AS distinct_canonical
  FROM corpus
)
SELECT coalesce(raw.rnk, canon.rnk) AS rnk, raw_label, raw_count, canonical_label, canonical_count,
       CAST(distinct_raw AS BIGINT) AS distinct_raw, CAST(distinct_canonical AS BIGINT) AS distinct_canonical,
       CAST(distinct_raw - distinct_canonical AS BIGINT) AS reduction
FROM (SELECT * FROM raw WHERE rnk <= 15) raw
FULL OUTER JOIN (SELECT * FROM canon WHERE rnk <= 15) canon USING (rnk)
CROSS JOIN d
ORDER BY 1
"""

LABEL_DISTRIBUTION_SQL = REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, label_canonical NULLS LAST) AS INTEGER) AS rnk,
       label_canonical, requests
FROM (SELECT label_canonical, count(*) AS requests FROM corpus GROUP BY 1)
ORDER BY requests DESC, label_canonical NULLS LAST
LIMIT 20
"""

TOKEN_STATS_SQL = REQUESTS_CTE + """
SELECT count(*) AS rows, count(*) FILTER (WHERE len(tokens) = 0) AS empty_rows,
       100.0 * count(*) FILTER (WHERE len(tokens) = 0) / count(*) AS empty_pct,
       avg(len(tokens)) AS mean_tokens, stddev_samp(len(tokens)) AS stddev_tokens,
       CAST(min(len(tokens)) AS INTEGER) AS min_tokens, CAST(max(len(tokens)) AS INTEGER) AS max_tokens
FROM corpus
"""

TOP_TOKENS_SQL = REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rnk, token, occurrences
FROM (SELECT token, count(*) AS occurrences FROM (SELECT unnest(tokens) AS token FROM corpus) GROUP BY 1)
ORDER BY occurrences DESC, token
LIMIT 30
"""

AREA_VOLUME_SQL = REQUESTS_CTE + """
SELECT area, requests, CAST(sum(requests) OVER () AS BIGINT) AS total,
       row_number() OVER (ORDER BY requests DESC, area) = 1 AS is_highest,
       row_number() OVER (ORDER BY requests, area) = 1 AS is_lowest
FROM (SELECT area, count(*) AS requests FROM areas GROUP BY 1)
"""

AREA_TOP_LABELS_SQL = REQUESTS_CTE + """
SELECT area, CAST(rk AS INTEGER) AS rnk, label_canonical, requests FROM (
  SELECT area, label_canonical, requests,
         row_number() OVER (PARTITION BY area ORDER BY requests DESC, label_canonical) AS rk
  FROM (SELECT area, label_canonical, count(*) AS requests FROM areas WHERE label_canonical IS NOT NULL GROUP BY 1, 2)
) WHERE rk <= 5
"""

REPORT_JSON_SQL = REQUESTS_CTE + """
SELECT area, list({'label_canonical': label_canonical, 'requests': requests} ORDER BY rk) AS top_labels FROM (
  SELECT area, label_canonical, requests,
         row_number() OVER (PARTITION BY area ORDER BY requests DESC, label_canonical) AS rk
  FROM (SELECT area, label_canonical, count(*) AS requests FROM areas WHERE label_canonical IS NOT NULL GROUP BY 1, 2)
) WHERE rk <= 5 GROUP BY area
"""

MEDIAN_RESOLUTION_SQL = REQUESTS_CTE + """
, hours AS (
  SELECT label_canonical,
         (epoch(date_trunc('second', closed_date)) - epoch(date_trunc('second', created_date))) / 3600.0 AS h
  FROM corpus WHERE label_canonical IS NOT NULL
)
SELECT label_canonical, count(*) AS requests,
       quantile_disc(h, 0.5) FILTER (WHERE h > 0) AS median_hours,
       quantile_disc(h, 0.5) FILTER (WHERE h > 0) / 24.0 AS median_days
FROM hours GROUP BY 1
"""

LATEST_REQUESTS_SQL = REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY created_date DESC, unique_key DESC, problem NULLS FIRST,
                               problem_detail NULLS FIRST, borough NULLS FIRST) AS INTEGER) AS rnk,
       unique_key, created_date, problem, problem_detail, borough
FROM requests WHERE created_date IS NOT NULL
ORDER BY rnk LIMIT 25
"""

TRENDING_TERMS_SQL = REQUESTS_CTE + """
, dated AS (SELECT created_date, tokens FROM corpus WHERE created_date IS NOT NULL),
mx AS (SELECT max(created_date) AS m FROM dated),
occ AS (
  SELECT unnest(tokens) AS term, floor(epoch(created_date) / (30 * 86400)) AS bucket,
         created_date >= (SELECT m FROM mx) - INTERVAL 30 DAY AS recent
  FROM dated
),
per_bucket AS (SELECT term, bucket, count(*) AS cnt, count(*) FILTER (WHERE recent) AS recent_cnt FROM occ GROUP BY 1, 2),
stats AS (
  SELECT term, CAST(sum(recent_cnt) AS BIGINT) AS recent_count, avg(cnt) AS hist_mean,
         coalesce(stddev_samp(cnt), 1.0) AS hist_std
  FROM per_bucket GROUP BY 1
)
SELECT term, recent_count, hist_mean, hist_std, (recent_count - hist_mean) / hist_std AS z
FROM stats
WHERE hist_std <> 0 AND recent_count >= 50 AND (recent_count - hist_mean) / hist_std > 3.0
ORDER BY z DESC, term LIMIT 50
"""

LABEL_INDEX_SQL = REQUESTS_CTE + """
SELECT label_canonical, CAST(row_number() OVER (ORDER BY requests DESC, label_canonical) - 1 AS INTEGER) AS label_index,
       requests
FROM (SELECT label_canonical, count(*) AS requests FROM classifier_rows GROUP BY 1)
"""

KEYWORD_BASELINE_SQL = REQUESTS_CTE + """
SELECT unique_key, label_canonical, predicted FROM keyword_pairs
"""

MAJORITY_BASELINE_SQL = REQUESTS_CTE + """
, top1 AS (
  SELECT label_canonical AS predicted_label FROM (SELECT label_canonical, count(*) AS n FROM classifier_rows GROUP BY 1)
  ORDER BY n DESC, label_canonical LIMIT 1
),
test AS (SELECT label_canonical FROM classifier_rows WHERE created_date >= TIMESTAMP '2024-01-01'),
lab AS (
  SELECT label, sum(n_true) AS n_true, sum(n_pred) AS n_pred, sum(tp) AS tp FROM (
    SELECT label_canonical AS label, count(*) AS n_true, 0 AS n_pred,
           count(*) FILTER (WHERE label_canonical = (SELECT predicted_label FROM top1)) AS tp FROM test GROUP BY 1
    UNION ALL SELECT (SELECT predicted_label FROM top1), 0, (SELECT count(*) FROM test), 0) GROUP BY 1
),
f AS (
  SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS p, CASE WHEN n_true > 0 THEN tp / n_true ELSE 0.0 END AS r
  FROM lab
)
SELECT (SELECT predicted_label FROM top1) AS predicted_label, CAST(sum(n_true) AS BIGINT) AS test_rows,
       sum(tp) / sum(n_true) AS accuracy,
       avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) AS macro_f1
FROM f
"""

CLASSIFICATION_METRICS_SQL = REQUESTS_CTE + """
SELECT CAST(sum(n_true) AS BIGINT) AS rows, sum(tp) / sum(n_true) AS accuracy,
       sum(f1 * n_true) / sum(n_true) AS weighted_f1, avg(f1) AS macro_f1
FROM per_label_f1
"""

PER_CLASS_METRICS_SQL = REQUESTS_CTE + """
SELECT label, round_even(precision, 3) AS precision, round_even(recall, 3) AS recall, round_even(f1, 3) AS f1,
       CAST(n_true AS BIGINT) AS support,
       CASE WHEN round_even(f1, 3) < 0.5 THEN 'WEAK' WHEN round_even(f1, 3) >= 0.85 THEN 'STRONG' ELSE '' END AS flag
FROM per_label_f1
"""

CONFUSION_MATRIX_SQL = REQUESTS_CTE + """
, lab AS (SELECT label_canonical AS l FROM keyword_pairs UNION SELECT predicted FROM keyword_pairs),
cnt AS (SELECT label_canonical AS t, predicted AS p, count(*) AS n FROM keyword_pairs GROUP BY 1, 2),
grid AS (SELECT a.l AS true_label, b.l AS predicted_label FROM lab a CROSS JOIN lab b)
SELECT true_label, predicted_label, CAST(coalesce(n, 0) AS BIGINT) AS cnt,
       CASE WHEN sum(coalesce(n, 0)) OVER (PARTITION BY true_label) > 0
            THEN coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY true_label) END AS share
FROM grid LEFT JOIN cnt ON cnt.t = grid.true_label AND cnt.p = grid.predicted_label
"""

TOP_MISTAKES_SQL = REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, true_label, predicted_label) AS INTEGER) AS rnk,
       true_label, predicted_label, cnt
FROM (SELECT label_canonical AS true_label, predicted AS predicted_label, count(*) AS cnt
      FROM keyword_pairs WHERE label_canonical <> predicted GROUP BY 1, 2)
ORDER BY rnk LIMIT 5
"""

MEDIAN_BASELINE_SQL = REQUESTS_CTE + """
SELECT unique_key, label_canonical, resolution_hours, predicted_hours FROM median_pairs
"""

REGRESSION_METRICS_SQL = REQUESTS_CTE + """
SELECT count(*) AS rows, avg(abs(resolution_hours - predicted_hours)) AS mae,
       sqrt(avg((resolution_hours - predicted_hours) ^ 2)) AS rmse,
       CASE WHEN var_pop(resolution_hours) > 0
            THEN 1 - sum((resolution_hours - predicted_hours) ^ 2) / (var_pop(resolution_hours) * count(*))
            ELSE 0.0 END AS r2
FROM median_pairs
"""

SIMILAR_REQUESTS_SQL = """
SELECT probe_id, CAST(rk AS INTEGER) AS rnk, unique_key, problem_detail, score FROM (
  SELECT p.probe_id, t.unique_key, t.problem_detail,
         list_dot_product(CAST(t.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) AS score,
         row_number() OVER (PARTITION BY p.probe_id
                            ORDER BY list_dot_product(CAST(t.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) DESC,
                                     t.unique_key, t.problem_detail) AS rk
  FROM text_vectors t CROSS JOIN probe_vectors p
) WHERE rk <= 3
"""

BAG_OF_WORDS_SQL = REQUESTS_CTE + """
, usable AS (SELECT row_number() OVER () AS rid, unique_key, tokens FROM corpus WHERE len(tokens) >= 2),
occ AS (SELECT rid, unique_key, unnest(tokens) AS term FROM usable),
per_row AS (SELECT rid, unique_key, term, count(*) AS cnt FROM occ GROUP BY 1, 2, 3),
freq AS (SELECT term, sum(cnt) AS occurrences, count(*) AS doc_freq FROM per_row GROUP BY 1),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS INTEGER) AS term_index
  FROM freq WHERE doc_freq >= 10 ORDER BY occurrences DESC, term LIMIT 10000
)
SELECT p.unique_key, p.term, v.term_index, CAST(p.cnt AS DOUBLE) AS cnt FROM per_row p JOIN vocab v USING (term)
"""

DUPLICATE_REQUESTS_SQL = REQUESTS_CTE + """
, cur AS (
  SELECT unique_key,
         coalesce(try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p')) AS created_date,
         coalesce(try_strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p')) AS closed_date,
         agency, problem, problem_detail, location_type, incident_zip, borough,
         try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude, status, resolution_description
  FROM requests_current
),
leg AS (
  SELECT unique_key,
         coalesce(try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p')) AS created_date,
         coalesce(try_strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p')) AS closed_date,
         agency, complaint_type AS problem, descriptor AS problem_detail, CAST(NULL AS VARCHAR) AS location_type,
         incident_zip, borough, try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
         status, resolution_description
  FROM requests_legacy
),
both_feeds AS (SELECT 'current' AS feed, * FROM cur UNION ALL SELECT 'legacy', * FROM leg),
per_key AS (
  SELECT feed, unique_key, count(*) AS n, count(DISTINCT coalesce(status, chr(0))) AS st FROM both_feeds GROUP BY 1, 2
),
exact AS (
  SELECT feed, count(*) AS n FROM both_feeds
  GROUP BY feed, unique_key, created_date, closed_date, agency, problem, problem_detail, location_type, incident_zip,
           borough, latitude, longitude, status, resolution_description
),
shared AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT unique_key FROM cur) a JOIN (SELECT DISTINCT unique_key FROM leg) b USING (unique_key)
)
SELECT k.feed, CAST(sum(k.n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE k.n > 1) AS repeated_keys,
       CAST((SELECT sum(e.n - 1) FROM exact e WHERE e.feed = k.feed) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE k.st > 1) AS status_changed_keys,
       CAST((SELECT n FROM shared) AS BIGINT) AS shared_keys
FROM per_key k GROUP BY k.feed
"""

LABEL_DRIFT_SQL = REQUESTS_CTE + """
, dated AS (SELECT date_trunc('month', created_date) AS month, label_canonical FROM corpus WHERE created_date IS NOT NULL),
counts AS (SELECT month, label_canonical, count(*) AS requests FROM dated GROUP BY 1, 2),
totals AS (SELECT month, sum(requests) AS total FROM counts GROUP BY 1),
top AS (
  SELECT label_canonical FROM counts WHERE label_canonical IS NOT NULL GROUP BY 1
  ORDER BY sum(requests) DESC, label_canonical LIMIT 10
),
grid AS (
  SELECT t.month, t.total, l.label_canonical, coalesce(c.requests, 0) AS requests
  FROM totals t CROSS JOIN top l
  LEFT JOIN counts c ON c.month = t.month AND c.label_canonical = l.label_canonical
),
shares AS (
  SELECT *, requests / total AS share,
         lag(month) OVER (PARTITION BY label_canonical ORDER BY month) AS prev_month,
         lag(requests / total) OVER (PARTITION BY label_canonical ORDER BY month) AS prev_share
  FROM grid
)
SELECT CAST(month AS DATE) AS month, label_canonical, CAST(requests AS BIGINT) AS requests, share,
       CASE WHEN prev_month = month - INTERVAL 1 MONTH THEN share - prev_share
            WHEN prev_month IS NOT NULL THEN share END AS share_change
FROM shares
"""

RESOLUTION_BY_AREA_SQL = REQUESTS_CTE + """
, rows AS (
  SELECT upper(left(lower(borough), 1)) || substr(lower(borough), 2) AS area, label_canonical,
         (epoch(date_trunc('second', closed_date)) - epoch(date_trunc('second', created_date))) / 3600.0 AS h
  FROM corpus
  WHERE lower(borough) IN ('northbank', 'eastmoor', 'harborside', 'westfield', 'southpoint')
    AND label_canonical IS NOT NULL
)
SELECT area, label_canonical, count(*) AS requests, quantile_disc(h, 0.5) FILTER (WHERE h > 0) AS median_hours
FROM rows GROUP BY 1, 2
"""


def _placed_rows(points: str) -> str:
    """CTEs placing the rows of relation ``points`` (columns rid, latitude,
    longitude) in districts: even-odd crossings and on-edge tests per ring, in
    exact decimals; a part contains a point strictly inside its outer ring and
    outside (and off) its holes."""
    return f"""
, verts AS ({READ_DISTRICTS_SQL}),
edges AS (
  SELECT a.boro_cd, a.part, a.ring,
         CAST(a.lon AS DECIMAL(18, 7)) AS x1, CAST(a.lat AS DECIMAL(18, 7)) AS y1,
         CAST(b.lon AS DECIMAL(18, 7)) AS x2, CAST(b.lat AS DECIMAL(18, 7)) AS y2
  FROM verts a JOIN verts b
    ON a.boro_cd = b.boro_cd AND a.part = b.part AND a.ring = b.ring AND b.vertex = a.vertex + 1
),
pt AS (
  SELECT rid, CAST(longitude AS DECIMAL(18, 7)) AS px, CAST(latitude AS DECIMAL(18, 7)) AS py
  FROM {points} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
ring_tests AS (
  SELECT pt.rid, e.boro_cd, e.part, e.ring,
         sum(CASE WHEN (e.y1 > pt.py) <> (e.y2 > pt.py)
                   AND ((pt.px - e.x1) * (e.y2 - e.y1) - (e.x2 - e.x1) * (pt.py - e.y1)) * sign(e.y2 - e.y1) < 0
                  THEN 1 ELSE 0 END) AS crossings,
         max(CASE WHEN (e.x2 - e.x1) * (pt.py - e.y1) - (e.y2 - e.y1) * (pt.px - e.x1) = 0
                   AND pt.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND pt.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                  THEN 1 ELSE 0 END) AS on_edge
  FROM pt CROSS JOIN edges e
  GROUP BY 1, 2, 3, 4
),
parts_in AS (
  SELECT rid, boro_cd FROM ring_tests GROUP BY rid, boro_cd, part
  HAVING bool_and(CASE WHEN ring = 0 THEN crossings % 2 = 1 AND on_edge = 0
                       ELSE NOT (crossings % 2 = 1 OR on_edge = 1) END)
),
placed AS (SELECT DISTINCT rid, boro_cd FROM parts_in)
"""


ASSIGN_DISTRICTS_SQL = (
    REQUESTS_CTE
    + ", numbered AS (SELECT row_number() OVER () AS rid, unique_key, latitude, longitude FROM requests)"
    + _placed_rows("numbered")
    + """
SELECT n.unique_key, n.latitude, n.longitude, p.boro_cd FROM numbered n LEFT JOIN placed p USING (rid)
"""
)

DISTRICT_VOLUME_SQL = (
    REQUESTS_CTE
    + ", numbered AS (SELECT row_number() OVER () AS rid, unique_key, latitude, longitude FROM requests)"
    + _placed_rows("numbered")
    + """
SELECT p.boro_cd, count(*) AS requests FROM numbered n LEFT JOIN placed p USING (rid) GROUP BY 1
"""
)

AREA_FINGERPRINTS_SQL = (
    REQUESTS_CTE
    + """, numbered AS (
  SELECT row_number() OVER () AS rid, latitude, longitude, tokens FROM corpus WHERE len(tokens) >= 1
)"""
    + _placed_rows("numbered")
    + """
, by_district AS (SELECT p.boro_cd AS grp, n.tokens FROM numbered n JOIN placed p USING (rid)),
by_area AS (SELECT area AS grp, tokens FROM areas WHERE len(tokens) >= 1),
lift_input AS (
  SELECT 'area' AS level, grp, unnest(tokens) AS term FROM by_area
  UNION ALL SELECT 'district', grp, unnest(tokens) FROM by_district
),
counts AS (SELECT level, grp, term, count(*) AS tf FROM lift_input GROUP BY 1, 2, 3),
g AS (SELECT level, grp, sum(tf) AS c_g FROM counts GROUP BY 1, 2),
t AS (SELECT level, term, sum(tf) AS c_t FROM counts GROUP BY 1, 2),
total AS (SELECT level, sum(tf) AS c FROM counts GROUP BY 1),
scored AS (
  SELECT counts.level, counts.grp, counts.term, counts.tf, (counts.tf / g.c_g) / (t.c_t / total.c) AS lift
  FROM counts JOIN g USING (level, grp) JOIN t USING (level, term) JOIN total USING (level)
  WHERE counts.tf >= CASE WHEN counts.level = 'area' THEN 100 ELSE 50 END
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY level, grp ORDER BY round(lift, 6) DESC, tf DESC, term) AS rk
  FROM scored
)
SELECT level, grp, CAST(rk AS INTEGER) AS rnk, term, CAST(tf AS BIGINT) AS tf, lift FROM ranked
WHERE rk <= CASE WHEN level = 'area' THEN 15 ELSE 10 END
"""
)

LEMMA_SUGGESTIONS_SQL = REQUESTS_CTE + r"""
, raw AS (
  SELECT list_filter(regexp_split_to_array(lower(coalesce(r.problem_detail, '')), '[^a-z]+'),
                     lambda t: length(t) >= 3 AND NOT list_contains(sl.terms, t)) AS tokens
  FROM requests r CROSS JOIN stop_list sl
),
vocab AS (SELECT token, count(*) AS occurrences FROM (SELECT unnest(tokens) AS token FROM raw) GROUP BY 1),
proposals AS (
  SELECT token, occurrences,
         CASE WHEN regexp_full_match(token, '[a-z]{2,}ies') THEN regexp_replace(token, 'ies$', 'y')
              WHEN regexp_full_match(token, '[a-z]{2,}(s|x|z|ch|sh)es') THEN regexp_replace(token, 'es$', '')
              WHEN regexp_full_match(token, '[a-z]{2,}[^s]s') THEN regexp_replace(token, 's$', '') END AS lemma
  FROM vocab
)
SELECT token, lemma, occurrences FROM proposals
WHERE lemma IN (SELECT token FROM vocab) AND token NOT IN (SELECT token FROM lemma_pairs)
"""

QUARANTINE_REQUESTS_SQL = r"""
WITH feeds AS (
  SELECT 'current' AS feed, unique_key, created_date, closed_date, latitude, longitude FROM requests_current
  UNION ALL
  SELECT 'legacy', unique_key, created_date, closed_date, latitude, longitude FROM requests_legacy
),
parsed AS (
  SELECT *,
         date_trunc('second', coalesce(try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'),
                                       try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p'))) AS c,
         date_trunc('second', coalesce(try_strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g'),
                                       try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p'))) AS d
  FROM feeds
),
judged AS (
  SELECT *, list_filter([
    CASE WHEN created_date IS NOT NULL AND c IS NULL THEN 'created_date' END,
    CASE WHEN closed_date IS NOT NULL AND d IS NULL THEN 'closed_date' END,
    CASE WHEN latitude IS NOT NULL AND try_cast(latitude AS DOUBLE) IS NULL THEN 'latitude' END,
    CASE WHEN longitude IS NOT NULL AND try_cast(longitude AS DOUBLE) IS NULL THEN 'longitude' END,
    CASE WHEN d <= c THEN 'closed_early' END,
    CASE WHEN d >= c + INTERVAL 17520 HOUR THEN 'closed_late' END], lambda r: r IS NOT NULL) AS reasons
  FROM parsed
)
SELECT feed, unique_key, created_date, closed_date, latitude, longitude, reasons FROM judged WHERE len(reasons) > 0
"""

OPEN_BACKLOG_SQL = REQUESTS_CTE + """
, pulls AS (
  SELECT unique_key, created_date, agency, max(closed_date) AS closed, coalesce(bool_or(status = 'Closed'), false) AS ended
  FROM requests WHERE created_date IS NOT NULL GROUP BY ALL
),
months AS (SELECT CAST(unnest(generate_series(DATE '2011-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, agency, count(*) AS open_requests
FROM months JOIN pulls ON created_date < month + INTERVAL 1 MONTH AND (closed IS NULL OR closed >= month + INTERVAL 1 MONTH)
WHERE closed IS NOT NULL OR NOT ended
GROUP BY ALL
"""

REFRESH_CORPUS_SQL = REQUESTS_CTE + r"""
, arrived AS (
  SELECT * FROM request_stream WHERE unique_key NOT IN (SELECT unique_key FROM corpus)
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY source_file, line_no) = 1
),
arrived_stripped AS (
  SELECT *, regexp_replace(problem, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS label_stripped FROM arrived
)
SELECT unique_key, created_date, closed_date, agency, problem, problem_detail, incident_zip, borough, latitude, longitude,
       status, label_canonical, tokens FROM corpus
UNION ALL
SELECT a.unique_key, try_strptime(a.created_date, '%Y-%m-%dT%H:%M:%S.%g'), NULL, a.agency, a.problem, a.problem_detail, NULL,
       a.borough, try_cast(a.latitude AS DOUBLE), try_cast(a.longitude AS DOUBLE), NULL,
       coalesce(lm.canonical_label, a.label_stripped),
       list_transform(
         list_filter(regexp_split_to_array(lower(coalesce(a.problem_detail, '')), '[^a-z]+'),
                     lambda t: length(t) >= 3 AND NOT list_contains(sl.terms, t)),
         lambda t: coalesce(lem.m[t], t))
FROM arrived_stripped a LEFT JOIN label_map lm ON lm.raw_label = lower(a.label_stripped) CROSS JOIN stop_list sl CROSS JOIN lemma_map lem
"""
