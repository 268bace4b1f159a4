"""Reference SQL for DuckDB over the input tables, used to test the Spark jobs.

Each constant states in plain SQL what one job returns, with window functions
over whole keys; it suits small test tables, not the scale the Spark jobs are
built for. Views are expected under the input table names (card_tx,
live_feed, tx_lines, alert_feed).
"""

from __future__ import annotations

STATES_LIST = "['HAH','HAN','HAL','HNH','HNN','HNL','NAH','NAN','NAL','NNH','NNN','NNL','LAH','LAN','LAL','LNH','LNN','LNL']"

# Training rows, their order, gaps, bands, letters and states.
TRAINING_CTES = """
tr AS (SELECT * FROM card_tx WHERE is_fraud = 0 AND category IS NOT NULL),
ord AS (
  SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS seq,
         count(*) OVER (PARTITION BY cc_num) AS card_rows
  FROM tr),
gaps AS (
  SELECT *, lag(unix_time) OVER (PARTITION BY cc_num ORDER BY seq) AS lag_time,
         unix_time - lag(unix_time) OVER (PARTITION BY cc_num ORDER BY seq) AS gap
  FROM ord),
amt_b AS (
  SELECT cc_num, category,
         CASE WHEN min(amt) = max(amt) THEN min(amt) ELSE avg(amt) END AS mean,
         CASE WHEN min(amt) = max(amt) THEN min(amt) ELSE avg(amt) - 2.0e0 * stddev_pop(amt) END AS low,
         CASE WHEN min(amt) = max(amt) THEN max(amt) ELSE avg(amt) + 2.0e0 * stddev_pop(amt) END AS high
  FROM tr GROUP BY cc_num, category),
gap_counts AS (SELECT cc_num, gap, count(*) AS c FROM gaps WHERE gap IS NOT NULL GROUP BY cc_num, gap),
gap_cum AS (
  SELECT *, sum(c) OVER (PARTITION BY cc_num ORDER BY gap) AS cum, sum(c) OVER (PARTITION BY cc_num) AS n
  FROM gap_counts),
vel_b AS (
  SELECT v.cc_num, m.mean_gap,
         CAST(max(CASE WHEN cum >= (n + 9) // 10 AND cum - c < (n + 9) // 10 THEN gap END) AS DOUBLE) AS low,
         CAST(max(CASE WHEN cum >= (9 * n + 9) // 10 AND cum - c < (9 * n + 9) // 10 THEN gap END) AS DOUBLE) AS high
  FROM gap_cum v
  JOIN (SELECT cc_num, avg(gap)::DOUBLE AS mean_gap FROM gaps WHERE gap IS NOT NULL GROUP BY cc_num) m
    ON v.cc_num = m.cc_num
  GROUP BY v.cc_num, m.mean_gap),
states AS (
  SELECT g.*, a.low AS amt_low, a.high AS amt_high, v.low AS vel_low, v.high AS vel_high,
    CASE WHEN g.amt > a.high THEN 'H' WHEN g.amt < a.low THEN 'L' ELSE 'N' END AS amt_letter,
    CASE WHEN TRY_CAST(substr(g.trans_time, 1, 2) AS INTEGER) < 5
           OR TRY_CAST(substr(g.trans_time, 1, 2) AS INTEGER) > 21 THEN 'A' ELSE 'N' END AS hour_letter,
    CASE WHEN g.gap < v.low THEN 'H' WHEN g.gap > v.high THEN 'L' ELSE 'N' END AS vel_letter
  FROM gaps g
  LEFT JOIN amt_b a ON g.cc_num = a.cc_num AND g.category = a.category
  LEFT JOIN vel_b v ON g.cc_num = v.cc_num),
enc AS (SELECT *, amt_letter || hour_letter || vel_letter AS state_code FROM states),
pseq AS (
  SELECT profile, cc_num, state_code,
         row_number() OVER (PARTITION BY profile ORDER BY unix_time, trans_num, seq) AS seq,
         count(*) OVER (PARTITION BY profile) AS n_states
  FROM enc WHERE profile IS NOT NULL),
seqs AS (
  SELECT 'card' AS level, cc_num AS entity, seq, card_rows AS n_states, state_code FROM enc
  UNION ALL
  SELECT 'profile', profile, seq, n_states, state_code FROM pseq),
trans AS (
  SELECT level, entity, seq,
         lag(state_code) OVER (PARTITION BY level, entity ORDER BY seq) AS from_state,
         state_code AS to_state
  FROM seqs),
counts AS (
  SELECT level, entity, from_state, to_state, count(*) AS n
  FROM trans WHERE from_state IS NOT NULL GROUP BY ALL),
row_tot AS (
  SELECT level, entity, from_state, sum(n) AS m, count(*) AS k FROM counts GROUP BY ALL),
seeds AS (
  SELECT level, entity, list(state_code ORDER BY seq) AS states
  FROM seqs WHERE seq > n_states - 4 GROUP BY level, entity),
summary AS (SELECT cc_num, count(*) AS tx_count, max(unix_time) AS last_unix_time FROM tr GROUP BY cc_num)
"""

# Live rows: valid data lines of the live topic, typed.
LIVE_CTES = """
msg AS (
  SELECT partition, "offset", arrival_ts, value, string_split(value, '|') AS f FROM live_feed
  WHERE NOT starts_with(value, 'ssn|')),
valid AS (
  SELECT * FROM msg
  WHERE len(f) = 26
    AND f[20] <> '' AND f[17] <> '' AND f[2] <> ''
    AND regexp_full_match(f[20], '[+-]?[0-9]+')
    AND f[23] IN ('0', '1')
    AND (f[14] = '' OR (regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[14] AS DATE) IS NOT NULL))
    AND (f[18] = '' OR (regexp_full_match(f[18], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[18] AS DATE) IS NOT NULL))
    AND (f[12] = '' OR regexp_full_match(f[12], '[+-]?[0-9]+'))
    AND (f[10] = '' OR regexp_full_match(f[10], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
    AND (f[11] = '' OR regexp_full_match(f[11], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
    AND (f[22] = '' OR regexp_full_match(f[22], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
    AND (f[25] = '' OR regexp_full_match(f[25], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
    AND (f[26] = '' OR regexp_full_match(f[26], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))),
live AS (
  SELECT partition, "offset", arrival_ts,
    nullif(f[2], '') AS cc_num, nullif(f[3], '') AS first, nullif(f[4], '') AS last,
    nullif(f[16], '') AS profile, nullif(f[17], '') AS trans_num,
    nullif(f[19], '') AS trans_time, CAST(f[20] AS BIGINT) AS unix_time,
    nullif(f[21], '') AS category, TRY_CAST(nullif(f[22], '') AS DOUBLE) AS amt,
    CAST(f[23] AS INTEGER) AS is_fraud, nullif(f[24], '') AS merchant
  FROM valid),
lrn AS (
  SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY "offset", partition) AS rn FROM live)
"""

# Live states, windows and scores.
SCORING_CTES = """
lenc AS (
  SELECT l.*, s.last_unix_time,
    l.unix_time - coalesce(lag(l.unix_time) OVER (PARTITION BY l.cc_num ORDER BY l.rn), s.last_unix_time) AS gap,
    (CASE WHEN l.amt > a.high THEN 'H' WHEN l.amt < a.low THEN 'L' ELSE 'N' END) ||
    (CASE WHEN TRY_CAST(substr(l.trans_time, 1, 2) AS INTEGER) < 5
            OR TRY_CAST(substr(l.trans_time, 1, 2) AS INTEGER) > 21 THEN 'A' ELSE 'N' END) AS am_hr,
    v.low AS vel_low, v.high AS vel_high
  FROM lrn l
  LEFT JOIN summary s ON l.cc_num = s.cc_num
  LEFT JOIN amt_b a ON l.cc_num = a.cc_num AND l.category = a.category
  LEFT JOIN vel_b v ON l.cc_num = v.cc_num),
lstate AS (
  SELECT *, am_hr || (CASE WHEN gap < vel_low THEN 'H' WHEN gap > vel_high THEN 'L' ELSE 'N' END) AS state_code
  FROM lenc),
fullseq AS (
  SELECT s.entity AS cc_num, CAST(u.i AS BIGINT) - len(s.states) AS pos, s.states[u.i] AS state_code
  FROM seeds s, LATERAL (SELECT unnest(range(1, len(s.states) + 1)) AS i) u
  WHERE s.level = 'card' AND s.entity IN (SELECT cc_num FROM lrn)
  UNION ALL
  SELECT cc_num, rn, state_code FROM lstate),
win AS (
  SELECT cc_num, pos,
    list(state_code ORDER BY pos) OVER (PARTITION BY cc_num ORDER BY pos ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS wnd
  FROM fullseq),
tpairs AS (
  SELECT l.partition, l."offset", l.cc_num, l.profile, w.wnd, t.i,
         w.wnd[t.i] AS from_state, w.wnd[t.i + 1] AS to_state
  FROM lstate l JOIN win w ON l.cc_num = w.cc_num AND l.rn = w.pos,
       LATERAL (SELECT unnest(range(1, 5)) AS i) t
  WHERE len(w.wnd) = 5),
tprob AS (
  SELECT p.*,
    coalesce(18.0e0 * cc.n / (18.0e0 * cr.m + 18 - cr.k), 1.0e0 / (18.0e0 * cr.m + 18 - cr.k), 1.0e0 / 18) AS p_card,
    coalesce(18.0e0 * pc.n / (18.0e0 * pr.m + 18 - pr.k), 1.0e0 / (18.0e0 * pr.m + 18 - pr.k), 1.0e0 / 18) AS p_profile
  FROM tpairs p
  LEFT JOIN counts cc ON cc.level = 'card' AND cc.entity = p.cc_num AND cc.from_state = p.from_state AND cc.to_state = p.to_state
  LEFT JOIN row_tot cr ON cr.level = 'card' AND cr.entity = p.cc_num AND cr.from_state = p.from_state
  LEFT JOIN counts pc ON pc.level = 'profile' AND pc.entity = p.profile AND pc.from_state = p.from_state AND pc.to_state = p.to_state
  LEFT JOIN row_tot pr ON pr.level = 'profile' AND pr.entity = p.profile AND pr.from_state = p.from_state),
miss AS (
  SELECT partition, "offset", avg(1 - p_card) AS card_miss, avg(1 - p_profile) AS profile_miss
  FROM tprob GROUP BY partition, "offset"),
scored AS (
  SELECT l.*, w.wnd,
    coalesce(m.card_miss, 0.0e0) AS card_miss, coalesce(m.profile_miss, 0.0e0) AS profile_miss,
    0.7e0 * coalesce(m.card_miss, 0.0e0) + 0.3e0 * coalesce(m.profile_miss, 0.0e0) AS score,
    0.7e0 * coalesce(m.card_miss, 0.0e0) + 0.3e0 * coalesce(m.profile_miss, 0.0e0) >= 0.945e0 AS alert
  FROM lstate l
  LEFT JOIN win w ON l.cc_num = w.cc_num AND l.rn = w.pos
  LEFT JOIN miss m ON l.partition = m.partition AND l."offset" = m."offset")
"""

EVALUATION_CTES = """
ev1 AS (
  SELECT *,
    max(is_fraud) OVER (PARTITION BY cc_num ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS truth,
    max(CASE WHEN is_fraud = 1 THEN rn END) OVER (PARTITION BY cc_num ORDER BY rn ROWS UNBOUNDED PRECEDING) AS last_fraud
  FROM scored),
ev2 AS (
  SELECT *,
    max(CASE WHEN alert THEN last_fraud END) OVER (PARTITION BY cc_num ORDER BY rn ROWS UNBOUNDED PRECEDING) AS caught
  FROM ev1),
ev AS (
  SELECT *, CASE WHEN alert OR coalesce(caught >= rn - 4, false) THEN 1 ELSE 0 END AS detected
  FROM ev2)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


TRAIN_MODEL_SQL = _with(TRAINING_CTES) + "SELECT level, entity, from_state, to_state, n FROM counts"

AMOUNT_BOUNDS_SQL = _with(TRAINING_CTES) + "SELECT cc_num, category, mean, low, high FROM amt_b"

VELOCITY_BOUNDS_SQL = _with(TRAINING_CTES) + "SELECT cc_num, mean_gap, low, high FROM vel_b"

PREVIOUS_TX_TIME_SQL = _with(TRAINING_CTES) + "SELECT cc_num, trans_num, unix_time, lag_time FROM gaps"

TIME_SINCE_PREVIOUS_SQL = _with(TRAINING_CTES) + (
    "SELECT cc_num, trans_num, coalesce(gap, 100000) AS time_since FROM gaps"
)

AMOUNT_CLASS_SQL = _with(TRAINING_CTES) + "SELECT cc_num, trans_num, amt_letter FROM enc"

HOUR_CLASS_SQL = """
SELECT trans_num, trans_time,
  CASE WHEN TRY_CAST(substr(trans_time, 1, 2) AS INTEGER) < 5
         OR TRY_CAST(substr(trans_time, 1, 2) AS INTEGER) > 21 THEN 'A' ELSE 'N' END AS hour_letter
FROM card_tx
"""

VELOCITY_CLASS_SQL = _with(TRAINING_CTES) + "SELECT cc_num, trans_num, gap, vel_letter FROM enc"

ENCODE_STATES_SQL = _with(TRAINING_CTES) + "SELECT cc_num, profile, trans_num, unix_time, state_code FROM enc"

STATE_INDEX_SQL = _with(TRAINING_CTES) + (
    f"SELECT state_code, CAST(list_position({STATES_LIST}, state_code) - 1 AS INTEGER) AS state_idx, "
    "count(*) AS n FROM enc GROUP BY state_code"
)

CARD_TX_COUNT_SQL = _with(TRAINING_CTES) + "SELECT cc_num, tx_count FROM summary"

CARD_LAST_SEEN_SQL = _with(TRAINING_CTES) + "SELECT cc_num, last_unix_time FROM summary"

CARD_SEQUENCES_SQL = _with(TRAINING_CTES) + "SELECT cc_num, seq, state_code FROM enc"

PROFILE_SEQUENCES_SQL = _with(TRAINING_CTES) + "SELECT profile, seq, cc_num, state_code FROM pseq"

STATE_TRANSITIONS_SQL = _with(TRAINING_CTES) + (
    "SELECT level, entity, seq, from_state, to_state FROM trans WHERE from_state IS NOT NULL"
)

TRANSITION_COUNTS_SQL = TRAIN_MODEL_SQL

_MATRIX = """
SELECT r.entity AS {key}, r.from_state, s.to_state,
  coalesce(18.0e0 * c.n, 1.0e0) / (18.0e0 * r.m + 18 - r.k) AS prob
FROM row_tot r
CROSS JOIN (SELECT unnest({states}) AS to_state) s
LEFT JOIN counts c ON c.level = r.level AND c.entity = r.entity AND c.from_state = r.from_state AND c.to_state = s.to_state
WHERE r.level = '{level}'
"""

CARD_TRANSITION_MATRIX_SQL = _with(TRAINING_CTES) + _MATRIX.format(key="cc_num", states=STATES_LIST, level="card")

PROFILE_TRANSITION_MATRIX_SQL = _with(TRAINING_CTES) + _MATRIX.format(
    key="profile", states=STATES_LIST, level="profile"
)

LAST_STATES_SQL = _with(TRAINING_CTES) + "SELECT level, entity, states FROM seeds"

SLIDING_STATE_WINDOWS_SQL = _with(TRAINING_CTES) + """
SELECT cc_num, seq AS end_seq, w AS "window" FROM (
  SELECT cc_num, seq, list(state_code ORDER BY seq) OVER (PARTITION BY cc_num ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS w
  FROM enc) WHERE len(w) = 5
"""

PROFILE_SLIDING_WINDOWS_SQL = _with(TRAINING_CTES) + """
SELECT profile, seq AS end_seq, w AS "window" FROM (
  SELECT profile, seq, list(state_code ORDER BY seq) OVER (PARTITION BY profile ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS w
  FROM pseq) WHERE len(w) = 5
"""

JOIN_AMOUNT_BOUNDS_SQL = _with(TRAINING_CTES) + """
SELECT t.cc_num, t.trans_num, t.category, t.amt, a.low, a.high
FROM tr t JOIN amt_b a ON t.cc_num = a.cc_num AND t.category = a.category
"""

JOIN_VELOCITY_BOUNDS_SQL = _with(TRAINING_CTES) + """
SELECT t.cc_num, t.trans_num, t.unix_time, v.low, v.high
FROM tr t LEFT JOIN vel_b v ON t.cc_num = v.cc_num
"""

AMOUNT_CLASS_RATIO_SQL = _with(TRAINING_CTES) + """
SELECT t.cc_num, t.trans_num,
  CASE WHEN t.amt > 2 * a.mean THEN 'H' WHEN t.amt < 0.5 * a.mean THEN 'L' ELSE 'N' END AS amt_letter
FROM tr t JOIN amt_b a ON t.cc_num = a.cc_num AND t.category = a.category
"""

CARD_PRESENT_CLASS_SQL = """
SELECT trans_num, category, CASE WHEN contains(category, '_net') THEN 'N' ELSE 'P' END AS cp_letter FROM card_tx
"""

FILTER_FRAUD_SQL = "SELECT * FROM card_tx WHERE is_fraud = 1"

FILTER_LEGITIMATE_SQL = "SELECT * FROM card_tx WHERE is_fraud = 0"

SORT_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY unix_time, trans_num) AS seq, trans_num, unix_time FROM card_tx
"""

SORT_BY_KEY_TIME_SQL = """
SELECT cc_num, row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS seq, trans_num, unix_time
FROM card_tx
"""

SCORE_TRANSACTIONS_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
SELECT partition, "offset", trans_num, cc_num, state_code, card_miss, profile_miss, score, alert FROM scored
"""

BLEND_SCORES_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
SELECT partition, "offset", card_miss, profile_miss, score FROM scored
"""

FLAG_ALERTS_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
SELECT partition, "offset", trans_num, cc_num, score FROM scored WHERE alert
"""

CARD_MISS_PROBABILITY_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
SELECT partition, "offset", coalesce(len(wnd) = 5, false) AS window_complete, card_miss FROM scored
"""

PROFILE_MISS_PROBABILITY_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
SELECT partition, "offset", profile_miss FROM scored
"""

EVALUATE_DETECTION_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES) + """
SELECT partition, "offset", cc_num, rn, CAST(truth AS INTEGER) AS truth, detected,
  CAST(truth + 2 * detected AS INTEGER) AS outcome FROM ev
"""

CONFUSION_COUNTS_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES) + """
SELECT count(*) FILTER (WHERE truth + 2 * detected = 0) AS tn,
       count(*) FILTER (WHERE truth + 2 * detected = 1) AS fn,
       count(*) FILTER (WHERE truth + 2 * detected = 2) AS fp,
       count(*) FILTER (WHERE truth + 2 * detected = 3) AS tp
FROM ev
"""

WINDOW_TRUTH_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES) + """
SELECT partition, "offset", CAST(truth AS INTEGER) AS truth FROM ev
"""

WINDOW_DETECTION_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES) + """
SELECT partition, "offset", alert, detected, CASE WHEN detected = 1 AND NOT alert THEN 1 ELSE 0 END AS carried FROM ev
"""

LATE_ARRIVALS_SQL = _with(TRAINING_CTES, LIVE_CTES) + """
SELECT partition, "offset", cc_num, unix_time, prior_max, prior_max - unix_time AS lateness FROM (
  SELECT l.*, greatest(max(l.unix_time) OVER (PARTITION BY l.cc_num ORDER BY l.rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       s.last_unix_time) AS prior_max
  FROM lrn l LEFT JOIN summary s ON l.cc_num = s.cc_num)
WHERE unix_time < prior_max
"""

# ---------------------------------------------------------------- raw lines

_DEC = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
_INT = "[+-]?[0-9]+"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

def _line_ctes(source: str, keys: str) -> str:
    """CTEs raw, cls and typed: lines of ``source`` split into fields, validated and typed."""
    return f"""
raw AS (SELECT {keys}, line, string_split(line, '|') AS f FROM {source}),
cls AS (
  SELECT *, starts_with(line, 'ssn|') AS header,
    len(f) = 26 AND f[2] <> '' AND f[17] <> ''
    AND regexp_full_match(f[20], '{_INT}') AND TRY_CAST(f[20] AS BIGINT) IS NOT NULL
    AND f[23] IN ('0', '1')
    AND (f[14] = '' OR (regexp_full_match(f[14], '{_DATE}') AND TRY_CAST(f[14] AS DATE) IS NOT NULL))
    AND (f[18] = '' OR (regexp_full_match(f[18], '{_DATE}') AND TRY_CAST(f[18] AS DATE) IS NOT NULL))
    AND (f[12] = '' OR (regexp_full_match(f[12], '{_INT}') AND TRY_CAST(f[12] AS BIGINT) IS NOT NULL))
    AND (f[10] = '' OR regexp_full_match(f[10], '{_DEC}'))
    AND (f[11] = '' OR regexp_full_match(f[11], '{_DEC}'))
    AND (f[22] = '' OR regexp_full_match(f[22], '{_DEC}'))
    AND (f[25] = '' OR regexp_full_match(f[25], '{_DEC}'))
    AND (f[26] = '' OR regexp_full_match(f[26], '{_DEC}')) AS ok
  FROM raw),
typed AS (
  SELECT {keys}, line,
    nullif(f[1], '') AS ssn, nullif(f[2], '') AS cc_num, nullif(f[3], '') AS first, nullif(f[4], '') AS last,
    nullif(f[5], '') AS gender, nullif(f[6], '') AS street, nullif(f[7], '') AS city, nullif(f[8], '') AS state,
    nullif(f[9], '') AS zip, CAST(nullif(f[10], '') AS DOUBLE) AS lat, CAST(nullif(f[11], '') AS DOUBLE) AS long,
    CAST(nullif(f[12], '') AS BIGINT) AS city_pop, nullif(f[13], '') AS job, CAST(nullif(f[14], '') AS DATE) AS dob,
    nullif(f[15], '') AS acct_num, nullif(f[16], '') AS profile, nullif(f[17], '') AS trans_num,
    CAST(nullif(f[18], '') AS DATE) AS trans_date, nullif(f[19], '') AS trans_time,
    CAST(f[20] AS BIGINT) AS unix_time, nullif(f[21], '') AS category, CAST(nullif(f[22], '') AS DOUBLE) AS amt,
    CAST(f[23] AS INTEGER) AS is_fraud, nullif(f[24], '') AS merchant,
    CAST(nullif(f[25], '') AS DOUBLE) AS merch_lat, CAST(nullif(f[26], '') AS DOUBLE) AS merch_long
  FROM cls WHERE NOT header AND ok)
"""


LINES_CTES = _line_ctes("tx_lines", "file_name, line_no")

_TX_COLS = (
    "ssn, cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob, acct_num, profile, "
    "trans_num, trans_date, trans_time, unix_time, category, amt, is_fraud, merchant, merch_lat, merch_long"
)

SCAN_TRANSACTIONS_SQL = _with(LINES_CTES) + f"SELECT file_name, line_no, {_TX_COLS} FROM typed"

DROP_HEADER_LINES_SQL = "SELECT file_name, line_no, line FROM tx_lines WHERE NOT starts_with(line, 'ssn|')"

UNION_SEGMENTS_SQL = _with(LINES_CTES) + """
SELECT file_name, line_no, regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\\.csv$', '') AS segment,
  trans_num, cc_num, profile, unix_time, amt, is_fraud
FROM typed
"""

SUBTRACT_LINES_SQL = """
SELECT file_name, line_no, line FROM tx_lines
WHERE line NOT IN (SELECT DISTINCT line FROM tx_lines WHERE contains(line, 'ssn|'))
"""

SPLIT_SEGMENTS_BY_LABEL_SQL = _with(LINES_CTES) + """
SELECT (CASE WHEN is_fraud = 1 THEN 'f_' ELSE 'l_' END) || regexp_replace(profile, '\\.json$', '') || '.csv' AS name,
  count(*) AS n_rows, min(unix_time) AS first_unix_time, max(unix_time) AS last_unix_time
FROM typed GROUP BY 1
"""

PARSE_TRANSACTIONS_SQL = _with(
    _line_ctes('(SELECT partition, "offset", value AS line FROM live_feed)', 'partition, "offset"')
) + f'SELECT partition, "offset", {_TX_COLS} FROM typed'

# ---------------------------------------------------------------- alerts

_ALERT_TYPED = """
msg AS (SELECT "offset", value, string_split(value, '|') AS p FROM alert_feed),
lay AS (
  SELECT "offset", value,
    CASE WHEN len(p) = 27 THEN p WHEN len(p) = 35 THEN list_concat(p[1:26], [p[35]]) END AS t
  FROM msg),
chk AS (
  SELECT *, t IS NOT NULL
    AND (t[2] = '' OR regexp_full_match(t[2], '{dec}'))
    AND (t[6] = '' OR (regexp_full_match(t[6], '{int}') AND TRY_CAST(t[6] AS BIGINT) IS NOT NULL))
    AND (t[10] = '' OR regexp_full_match(t[10], '{dec}'))
    AND (t[11] = '' OR regexp_full_match(t[11], '{dec}'))
    AND (t[18] = '' OR regexp_full_match(t[18], '{dec}'))
    AND (t[19] = '' OR regexp_full_match(t[19], '{dec}'))
    AND (t[20] = '' OR (regexp_full_match(t[20], '{int}') AND TRY_CAST(t[20] AS BIGINT) IS NOT NULL))
    AND (t[22] = '' OR (regexp_full_match(t[22], '{date}') AND TRY_CAST(t[22] AS DATE) IS NOT NULL))
    AND (t[24] = '' OR (regexp_full_match(t[24], '{date}') AND TRY_CAST(t[24] AS DATE) IS NOT NULL))
    AND (t[26] = '' OR (regexp_full_match(t[26], '{int}') AND TRY_CAST(t[26] AS INTEGER) IS NOT NULL)) AS ok
  FROM lay),
al AS (
  SELECT "offset", t,
    nullif(t[1], '') AS trans_num, CAST(nullif(t[2], '') AS DOUBLE) AS amt, nullif(t[3], '') AS first,
    nullif(t[4], '') AS last, nullif(t[5], '') AS merchant, CAST(nullif(t[6], '') AS BIGINT) AS unix_time,
    nullif(t[7], '') AS category, nullif(t[8], '') AS three_letter, nullif(t[9], '') AS cc_num,
    CAST(nullif(t[10], '') AS DOUBLE) AS merch_lat, CAST(nullif(t[11], '') AS DOUBLE) AS merch_long,
    nullif(t[12], '') AS ssn, nullif(t[13], '') AS gender, nullif(t[14], '') AS street, nullif(t[15], '') AS city,
    nullif(t[16], '') AS state, nullif(t[17], '') AS zip, CAST(nullif(t[18], '') AS DOUBLE) AS lat,
    CAST(nullif(t[19], '') AS DOUBLE) AS long, CAST(nullif(t[20], '') AS BIGINT) AS city_pop, nullif(t[21], '') AS job,
    CAST(nullif(t[22], '') AS DATE) AS dob, nullif(t[23], '') AS acct_num, CAST(nullif(t[24], '') AS DATE) AS trans_date,
    nullif(t[25], '') AS trans_time, CAST(nullif(t[26], '') AS INTEGER) AS is_fraud, nullif(t[27], '') AS profile
  FROM chk WHERE ok)
""".format(dec=_DEC, int=_INT, date=_DATE)

_ALERT_COLS = (
    "trans_num, amt, first, last, merchant, unix_time, category, three_letter, cc_num, merch_lat, merch_long, ssn, "
    "gender, street, city, state, zip, lat, long, city_pop, job, dob, acct_num, trans_date, trans_time, is_fraud, profile"
)

PARSE_ALERTS_SQL = _with(_ALERT_TYPED) + f'SELECT "offset", {_ALERT_COLS} FROM al'

CLEAN_MERCHANT_SQL = _with(_ALERT_TYPED) + """
SELECT "offset", replace(merchant, 'fraud_', '') AS merchant, replace(profile, 'fraud_', '') AS profile FROM al
"""

RECORD_ALERTS_SQL = _with(_ALERT_TYPED) + (
    f'SELECT "offset", {_ALERT_COLS.replace("merchant,", "replace(merchant, \'fraud_\', \'\') AS merchant,").replace(", profile", ", replace(profile, \'fraud_\', \'\') AS profile")} FROM al'
)

ALERT_MARKERS_SQL = _with(_ALERT_TYPED) + """
SELECT "offset", trans_num AS tx_id, first AS fname, last AS lname, replace(merchant, 'fraud_', '') AS merchant,
  amt AS tx_amt, trans_date AS tx_date, trans_time AS tx_time, merch_lat, merch_long
FROM al
"""

MARKER_POPUP_SQL = _with(_ALERT_TYPED) + """
SELECT "offset",
  'Trans Num: ' || coalesce(trans_num, '') || '<br/>Trans Time: ' || coalesce(strftime(trans_date, '%Y-%m-%d'), '')
  || ' - ' || coalesce(trans_time, '') || '<br/>Amount ' || coalesce(nullif(t[2], ''), '') || '<br/>Customer: '
  || coalesce(first, '') || ' ' || coalesce(last, '') || '<br/>Merchant: '
  || coalesce(replace(merchant, 'fraud_', ''), '') || '<br/>' AS popup
FROM al
"""

CLUSTER_MARKERS_SQL = _with(_ALERT_TYPED) + """
SELECT CAST(floor(merch_lat / 0.5) AS BIGINT) AS cell_lat, CAST(floor(merch_long / 0.5) AS BIGINT) AS cell_long,
  count(*) AS n, avg(merch_lat) AS centroid_lat, avg(merch_long) AS centroid_long
FROM al WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL GROUP BY 1, 2
"""

WRITE_ALERT_LOG_SQL = _with(_ALERT_TYPED) + """
SELECT row_number() OVER (ORDER BY o) AS line_no, line FROM (
  SELECT -1 AS o, 'trans_num|amt|first|last|merchant|unix_time|category|three_letter|cc_num|merch_lat|merch_long|ssn|gender|street|city|state|zip|lat|long|city_pop|job|dob|acct_num|trans_date|trans_time|is_fraud|profile' AS line
  UNION ALL
  SELECT "offset", array_to_string(list_concat(t[1:4], [replace(t[5], 'fraud_', '')], t[6:26], [replace(t[27], 'fraud_', '')]), '|')
  FROM al)
"""

# ---------------------------------------------------------------- live, more

FORMAT_EVENT_TIME_SQL = _with(LIVE_CTES) + """
SELECT partition, "offset", unix_time,
  strftime(make_timestamp(unix_time * 1000000), '%a %b ') || lpad(CAST(day(make_timestamp(unix_time * 1000000)) AS VARCHAR), 2, ' ')
  || strftime(make_timestamp(unix_time * 1000000), ' %H:%M:%S %Y') AS event_time
FROM live
"""

MODEL_EXCEEDANCES_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
SELECT partition, "offset", 'card' AS model, card_miss AS miss FROM scored WHERE card_miss > 0.945e0
UNION ALL
SELECT partition, "offset", 'profile', profile_miss FROM scored WHERE profile_miss > 0.945e0
"""

LOOKUP_MODEL_SQL = _with(TRAINING_CTES, LIVE_CTES) + """
SELECT c.level, c.entity, c.from_state, c.to_state, c.n FROM counts c
WHERE (c.level = 'card' AND c.entity IN (SELECT cc_num FROM live WHERE cc_num IS NOT NULL))
   OR (c.level = 'profile' AND c.entity IN (SELECT profile FROM live WHERE profile IS NOT NULL))
"""

COLD_START_HISTORY_SQL = _with(TRAINING_CTES, LIVE_CTES) + """
SELECT l.cc_num, s.states IS NULL AS cold, coalesce(s.states, ['NNN', 'NNN', 'NNN', 'NNN']) AS seeds
FROM (SELECT DISTINCT cc_num FROM live) l LEFT JOIN seeds s ON s.level = 'card' AND s.entity = l.cc_num
"""

EVALUATION_LISTS_CTES = """
evl AS (
  SELECT *,
    list(trans_num ORDER BY rn) OVER (PARTITION BY cc_num ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent_ids,
    sum(is_fraud) OVER (PARTITION BY cc_num ORDER BY rn ROWS UNBOUNDED PRECEDING) AS nf
  FROM ev),
frl AS (
  SELECT cc_num, nf, list(trans_num ORDER BY rn) OVER (PARTITION BY cc_num ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS fl
  FROM evl WHERE is_fraud = 1),
evf AS (
  SELECT e.*, coalesce(f.fl, []) AS fraud_ids FROM evl e LEFT JOIN frl f ON e.cc_num = f.cc_num AND e.nf = f.nf),
eva AS (
  SELECT *, max(CASE WHEN alert THEN rn END) OVER (PARTITION BY cc_num ORDER BY rn ROWS UNBOUNDED PRECEDING) AS last_alert_rn
  FROM evf),
evw AS (
  SELECT a.*, b.recent_ids AS alert_ids FROM eva a LEFT JOIN evl b ON a.cc_num = b.cc_num AND b.rn = a.last_alert_rn)
"""

RECENT_TX_IDS_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES, EVALUATION_LISTS_CTES) + """
SELECT partition, "offset", recent_ids FROM evl
"""

RECENT_FRAUD_IDS_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES, EVALUATION_LISTS_CTES) + """
SELECT partition, "offset", fraud_ids FROM evf
"""

LAST_ALERT_WINDOW_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES, EVALUATION_LISTS_CTES) + """
SELECT partition, "offset", alert_ids FROM evw
"""

CAUGHT_FRAUD_IDS_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES, EVALUATION_LISTS_CTES) + """
SELECT partition, "offset",
  list_filter(recent_ids, lambda x, i: list_contains(fraud_ids, x) AND list_contains(coalesce(alert_ids, []), x)
    AND list_position(recent_ids, x) = i) AS caught_ids
FROM evw
"""

DETECTION_RATES_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES) + """
SELECT coalesce(tp / nullif(tp + fn, 0), 0.0e0) AS tpr, coalesce(tn / nullif(tn + fp, 0), 0.0e0) AS tnr,
  coalesce(fp / nullif(tn + fp, 0), 0.0e0) AS fpr, coalesce(fn / nullif(tp + fn, 0), 0.0e0) AS fnr, n_tx, n_fraud
FROM (
  SELECT count(*) FILTER (WHERE truth + 2 * detected = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE truth + 2 * detected = 1)::DOUBLE AS fn,
         count(*) FILTER (WHERE truth + 2 * detected = 2)::DOUBLE AS fp,
         count(*) FILTER (WHERE truth + 2 * detected = 3)::DOUBLE AS tp,
         count(*) AS n_tx, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud
  FROM ev)
"""

RUNNING_METRICS_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES) + """
SELECT partition, "offset", n_tx, n_fraud, tn, fn, fp, tp,
  coalesce(tp / nullif(tp + fn, 0), 0.0e0) AS tpr, coalesce(tn / nullif(tn + fp, 0), 0.0e0) AS tnr,
  coalesce(fp / nullif(tn + fp, 0), 0.0e0) AS fpr, coalesce(fn / nullif(tp + fn, 0), 0.0e0) AS fnr
FROM (
  SELECT partition, "offset",
    count(*) OVER w AS n_tx, sum(is_fraud) OVER w AS n_fraud,
    sum(CASE WHEN truth + 2 * detected = 0 THEN 1 ELSE 0 END) OVER w AS tn,
    sum(CASE WHEN truth + 2 * detected = 1 THEN 1 ELSE 0 END) OVER w AS fn,
    sum(CASE WHEN truth + 2 * detected = 2 THEN 1 ELSE 0 END) OVER w AS fp,
    sum(CASE WHEN truth + 2 * detected = 3 THEN 1 ELSE 0 END) OVER w AS tp
  FROM ev
  WINDOW w AS (ORDER BY arrival_ts, partition, "offset" ROWS UNBOUNDED PRECEDING))
"""

THRESHOLD_SWEEP_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
, th AS (SELECT unnest([0.8e0, 0.85e0, 0.9e0, 0.945e0, 0.95e0]) AS threshold),
sw AS (
  SELECT s.*, th.threshold, s.score >= th.threshold AS a,
    max(s.is_fraud) OVER (PARTITION BY th.threshold, s.cc_num ORDER BY s.rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS truth,
    max(CASE WHEN s.is_fraud = 1 THEN s.rn END) OVER (PARTITION BY th.threshold, s.cc_num ORDER BY s.rn ROWS UNBOUNDED PRECEDING) AS last_fraud
  FROM scored s CROSS JOIN th),
sw2 AS (
  SELECT *, max(CASE WHEN a THEN last_fraud END) OVER (PARTITION BY threshold, cc_num ORDER BY rn ROWS UNBOUNDED PRECEDING) AS caught
  FROM sw),
sw3 AS (SELECT *, truth + 2 * (CASE WHEN a OR coalesce(caught >= rn - 4, false) THEN 1 ELSE 0 END) AS outcome FROM sw2),
agg AS (
  SELECT threshold, count(*) FILTER (WHERE a) AS alerts,
    count(*) FILTER (WHERE outcome = 0) AS tn, count(*) FILTER (WHERE outcome = 1) AS fn,
    count(*) FILTER (WHERE outcome = 2) AS fp, count(*) FILTER (WHERE outcome = 3) AS tp
  FROM sw3 GROUP BY threshold)
SELECT threshold, alerts, tn, fn, fp, tp,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0e0) AS tpr, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0.0e0) AS tnr,
  coalesce(fp::DOUBLE / nullif(tn + fp, 0), 0.0e0) AS fpr, coalesce(fn::DOUBLE / nullif(tp + fn, 0), 0.0e0) AS fnr
FROM agg
"""

# Training from the raw segment files: the same CTEs over the valid lines.
TRAIN_FROM_SEGMENT_FILES_SQL = _with(LINES_CTES, TRAINING_CTES.replace("FROM card_tx", "FROM typed")) + (
    "SELECT level, entity, from_state, to_state, n FROM counts"
)

SEGMENT_DETECTION_RATES_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES) + """
SELECT profile, n_tx, n_fraud, alerts, tn, fn, fp, tp,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0e0) AS tpr, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0.0e0) AS tnr,
  coalesce(fp::DOUBLE / nullif(tn + fp, 0), 0.0e0) AS fpr, coalesce(fn::DOUBLE / nullif(tp + fn, 0), 0.0e0) AS fnr
FROM (
  SELECT profile, count(*) AS n_tx, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud, count(*) FILTER (WHERE alert) AS alerts,
    count(*) FILTER (WHERE truth + 2 * detected = 0) AS tn, count(*) FILTER (WHERE truth + 2 * detected = 1) AS fn,
    count(*) FILTER (WHERE truth + 2 * detected = 2) AS fp, count(*) FILTER (WHERE truth + 2 * detected = 3) AS tp
  FROM ev GROUP BY profile)
"""

_EVALUATED = (TRAINING_CTES, LIVE_CTES, SCORING_CTES, EVALUATION_CTES)


def _runs(name: str, hits: str) -> str:
    """Rows of ``ev`` in groups whose ``rn`` differ by at most 4 from one to the next."""
    return f"""
{name}_b AS (
  SELECT *, CASE WHEN rn - lag(rn) OVER (PARTITION BY cc_num ORDER BY rn) <= 4 THEN 0 ELSE 1 END AS begins FROM ev WHERE {hits}),
{name} AS (SELECT *, sum(begins) OVER (PARTITION BY cc_num ORDER BY rn) AS g FROM {name}_b)
"""


FRAUD_LOSSES_SQL = _with(*_EVALUATED, _runs("fr", "is_fraud = 1")) + """
, once AS (SELECT cc_num, g, trans_num, min(rn) AS rn, arg_min(coalesce(amt, 0), rn) AS amt FROM fr GROUP BY ALL),
spree AS (
  SELECT cc_num, g, min(rn) AS first_rn, max(rn) AS last_rn, arg_min(unix_time, rn) AS began FROM fr GROUP BY cc_num, g),
alerted AS (
  SELECT s.cc_num, s.g, s.first_rn, s.last_rn, s.began, min(e.rn) AS alert_rn, arg_min(e.unix_time, e.rn) AS alerted_at
  FROM spree s LEFT JOIN ev e ON e.cc_num = s.cc_num AND e.alert AND e.rn BETWEEN s.first_rn AND s.last_rn + 4 GROUP BY ALL)
SELECT a.cc_num, a.first_rn, a.last_rn, count(*) AS frauds, sum(o.amt) AS amount, a.alert_rn,
  sum(CASE WHEN a.alert_rn IS NULL OR o.rn < a.alert_rn THEN o.amt ELSE 0 END) AS lost, a.alerted_at - a.began AS seconds_to_alert
FROM alerted a JOIN once o ON a.cc_num = o.cc_num AND a.g = o.g
GROUP BY a.cc_num, a.first_rn, a.last_rn, a.alert_rn, a.alerted_at, a.began
"""

ALERT_CASES_SQL = _with(*_EVALUATED, _runs("al", "alert")) + """
, cases AS (
  SELECT cc_num, min(rn) AS first_rn, max(rn) AS last_rn, count(*) AS alerts, max(score) AS top_score FROM al GROUP BY cc_num, g),
steps AS (
  SELECT partition, "offset", from_state, to_state, 0.7e0 * p_card + 0.3e0 * p_profile AS likely FROM tprob WHERE i = 4),
covered AS (
  SELECT c.first_rn, e.*, s.from_state, s.to_state, s.likely, min(s.likely) OVER (PARTITION BY c.cc_num, c.first_rn) AS least
  FROM cases c JOIN ev e ON e.cc_num = c.cc_num AND e.rn BETWEEN c.first_rn - 4 AND c.last_rn
  LEFT JOIN steps s ON e.partition = s.partition AND e."offset" = s."offset"),
once AS (
  SELECT cc_num, first_rn, trans_num, arg_min(coalesce(amt, 0), rn) AS amt, arg_min(is_fraud, rn) AS is_fraud FROM covered GROUP BY ALL),
money AS (SELECT cc_num, first_rn, sum(amt) AS amount, count(*) FILTER (WHERE is_fraud = 1) AS frauds FROM once GROUP BY ALL),
odd AS (
  SELECT cc_num, first_rn, arg_max(from_state, rn) AS from_state, arg_max(to_state, rn) AS to_state
  FROM covered WHERE likely <= least + 1e-9 GROUP BY ALL)
SELECT c.cc_num, c.first_rn, last_rn, alerts, top_score, amount, frauds, from_state, to_state
FROM cases c JOIN money m ON c.cc_num = m.cc_num AND c.first_rn = m.first_rn
LEFT JOIN odd o ON c.cc_num = o.cc_num AND c.first_rn = o.first_rn
"""

SEGMENT_THRESHOLDS_SQL = THRESHOLD_SWEEP_SQL[:THRESHOLD_SWEEP_SQL.index("agg AS (")].replace(
    "unnest([0.8e0, 0.85e0, 0.9e0, 0.945e0, 0.95e0])", "unnest(list_append([i / 100.0e0 FOR i IN range(80, 100)], 0.945e0))"
) + """
agg AS (
  SELECT profile, threshold, count(*) AS n_tx, count(*) FILTER (WHERE a) AS alerts,
    count(*) FILTER (WHERE outcome = 0) AS tn, count(*) FILTER (WHERE outcome = 1) AS fn,
    count(*) FILTER (WHERE outcome = 2) AS fp, count(*) FILTER (WHERE outcome = 3) AS tp
  FROM sw3 WHERE profile IS NOT NULL GROUP BY profile, threshold),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY profile ORDER BY
    CASE WHEN tp + fn = 0 AND threshold = 0.945e0 THEN 0 ELSE 1 END,
    tp * greatest(tn + fp, 1) - fp * greatest(tp + fn, 1) DESC, threshold DESC) AS place
  FROM agg)
SELECT profile, threshold, n_tx, alerts, tn, fn, fp, tp,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0e0) AS tpr, coalesce(fp::DOUBLE / nullif(tn + fp, 0), 0.0e0) AS fpr
FROM ranked WHERE place = 1
"""

COMPROMISED_MERCHANTS_SQL = _with(LIVE_CTES) + """
, rows AS (
  SELECT cc_num, unix_time, is_fraud, merchant FROM card_tx UNION ALL SELECT cc_num, unix_time, is_fraud, merchant FROM live),
hit AS (SELECT cc_num, min(unix_time) AS at FROM rows WHERE is_fraud = 1 GROUP BY cc_num),
bought AS (
  SELECT r.cc_num, replace(merchant, 'fraud_', '') AS merchant, h.at IS NOT NULL AS hit,
    CAST(date_trunc('month', make_timestamp(unix_time * 1000000)) AS DATE) AS month
  FROM rows r LEFT JOIN hit h ON r.cc_num = h.cc_num WHERE is_fraud = 0 AND (h.at IS NULL OR unix_time < h.at)),
share AS (
  SELECT month, count(DISTINCT CASE WHEN hit THEN cc_num END)::DOUBLE / count(DISTINCT cc_num) AS share FROM bought GROUP BY month),
shop AS (
  SELECT merchant, month, count(DISTINCT cc_num) AS cards, count(DISTINCT CASE WHEN hit THEN cc_num END) AS hit_cards
  FROM bought WHERE merchant IS NOT NULL GROUP BY merchant, month)
SELECT merchant, s.month, cards, hit_cards, (hit_cards::DOUBLE / cards) / nullif(share, 0) AS lift
FROM shop s JOIN share t ON s.month = t.month
"""

_CUSTOMER = "first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob, acct_num, profile, ssn"

CHECK_CUSTOMER_FILE_SQL = f"""
WITH live AS ({PARSE_TRANSACTIONS_SQL}),
rows AS (
  SELECT cc_num, ssn, 0 AS is_live, ROW({_CUSTOMER}) AS who FROM card_tx
  UNION ALL SELECT cc_num, ssn, 1, ROW({_CUSTOMER}) FROM live),
file AS (SELECT DISTINCT cc_num, ssn, ROW({_CUSTOMER}) AS who FROM cardholders),
cards AS (SELECT cc_num FROM rows UNION SELECT cc_num FROM file),
found AS (
  SELECT c.cc_num, f.cc_num IS NOT NULL AS in_file, count(*) FILTER (WHERE r.is_live = 0) AS train_rows,
    count(*) FILTER (WHERE r.is_live = 1) AS live_rows,
    count(*) FILTER (WHERE f.cc_num IS NOT NULL AND r.cc_num IS NOT NULL AND r.who IS DISTINCT FROM f.who) AS conflicts
  FROM cards c LEFT JOIN file f ON c.cc_num = f.cc_num LEFT JOIN rows r ON c.cc_num = r.cc_num GROUP BY ALL)
SELECT d.cc_num, in_file, train_rows, live_rows, conflicts,
  CASE WHEN in_file THEN [] ELSE coalesce((
    SELECT list(DISTINCT f.cc_num ORDER BY f.cc_num) FROM file f JOIN rows r ON f.ssn = r.ssn WHERE r.cc_num = d.cc_num), []) END AS known_cards
FROM found d
"""

_TX_NAMES = ("ssn, cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob, acct_num, profile, "
             "trans_num, trans_date, trans_time, unix_time, category, amt, is_fraud, merchant, merch_lat, merch_long")

EXTEND_HISTORY_SQL = f"""
WITH rows AS (
  SELECT 'history' AS source, 0 AS rank, NULL AS f, 0 AS a, 0 AS b, {_TX_NAMES} FROM card_tx
  UNION ALL SELECT 'files', 1, file_name, line_no, 0, {_TX_NAMES} FROM ({SCAN_TRANSACTIONS_SQL})
  UNION ALL SELECT 'live', 2, NULL, partition, "offset", {_TX_NAMES} FROM ({PARSE_TRANSACTIONS_SQL})),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY rank, f, a, b) AS place,
    count(*) OVER (PARTITION BY trans_num) AS copies, CAST(ROW({_TX_NAMES}) AS VARCHAR) AS whole FROM rows),
differing AS (SELECT trans_num, count(DISTINCT whole) > 1 AS conflict FROM numbered GROUP BY trans_num)
SELECT {_TX_NAMES.replace("trans_num", "n.trans_num")}, source, copies, conflict
FROM numbered n JOIN differing d ON n.trans_num = d.trans_num WHERE place = 1
"""

CARD_STATE_HISTORY_SQL = _with(TRAINING_CTES, LIVE_CTES, SCORING_CTES) + """
, days AS (
  SELECT cc_num, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS run_date, arg_max(unix_time, rn) AS last_unix_time,
    arg_max(wnd, rn) AS states, max(rn) AS live_rows FROM scored GROUP BY ALL),
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS run FROM (SELECT DISTINCT run_date FROM days))
SELECT 0 AS run, s.cc_num, CAST(NULL AS DATE) AS run_date, last_unix_time, e.states, 0 AS live_rows
FROM summary s JOIN seeds e ON e.level = 'card' AND e.entity = s.cc_num
UNION ALL
SELECT run, cc_num, d.run_date, last_unix_time, states, live_rows FROM days d JOIN runs r ON d.run_date = r.run_date
"""

_IN_EVENT_ORDER = LIVE_CTES.replace(
    """row_number() OVER (PARTITION BY cc_num ORDER BY "offset", partition) AS rn FROM live)""",
    """row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS rn FROM (
    SELECT * FROM live QUALIFY row_number() OVER (PARTITION BY cc_num, trans_num ORDER BY "offset", partition) = 1))""",
)

CORRECT_LIVE_SCORES_SQL = f"""
WITH before AS ({_with(TRAINING_CTES, LIVE_CTES, SCORING_CTES)} SELECT * FROM scored),
again AS ({_with(TRAINING_CTES, _IN_EVENT_ORDER, SCORING_CTES)} SELECT * FROM scored)
SELECT a.partition, a."offset", a.cc_num, a.trans_num, b.score AS live_score, b.alert AS live_alert, a.score, a.alert,
  CASE WHEN a.alert AND NOT b.alert THEN 'missed' WHEN b.alert AND NOT a.alert THEN 'needless' ELSE 'same' END AS change
FROM again a JOIN before b ON a.partition = b.partition AND a."offset" = b."offset"
"""


def _backtest(month: str, after: str) -> str:
    """One month of history scored by a model of all rows before it."""
    start, end = (f"epoch(TIMESTAMP '{day}')" for day in (month, after))
    live = f"""
lrn AS (
  SELECT 0 AS partition, row_number() OVER (ORDER BY cc_num, unix_time, trans_num) AS "offset",
    row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS rn, * FROM card_tx
  WHERE unix_time >= {start} AND unix_time < {end})"""
    return _with(TRAINING_CTES.replace("FROM card_tx WHERE", f"FROM card_tx WHERE unix_time < {start} AND"), live, SCORING_CTES, EVALUATION_CTES) + f"""
SELECT DATE '{month}' AS month, (SELECT count(*) FROM tr) AS training_rows, count(*) AS n_tx,
  count(*) FILTER (WHERE is_fraud = 1) AS n_fraud, count(*) FILTER (WHERE alert) AS alerts,
  count(*) FILTER (WHERE truth + 2 * detected = 0) AS tn, count(*) FILTER (WHERE truth + 2 * detected = 1) AS fn,
  count(*) FILTER (WHERE truth + 2 * detected = 2) AS fp, count(*) FILTER (WHERE truth + 2 * detected = 3) AS tp FROM ev"""


BACKTEST_MODEL_SQL = """
SELECT *, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0e0) AS tpr, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0.0e0) AS tnr,
  coalesce(fp::DOUBLE / nullif(tn + fp, 0), 0.0e0) AS fpr, coalesce(fn::DOUBLE / nullif(tp + fn, 0), 0.0e0) AS fnr
FROM (""" + " UNION ALL ".join(f"({_backtest(f'2025-0{m}-01', f'2025-0{m + 1}-01')})" for m in range(2, 7)) + ")"
