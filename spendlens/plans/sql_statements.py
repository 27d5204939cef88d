"""DuckDB SQL stating what the jobs return, written from their definitions.

Each constant is a complete query over views named like the tables
(``campaigns``, ``impressions``, ``app_events``, ``installs``,
``rollup_batches``).  The tests run these in DuckDB and compare the results
with the Spark jobs; they are an independent statement of the semantics, not
the way the jobs compute.  Division by zero gives NULL through ``NULLIF``;
integer sums are cast back to BIGINT.
"""

from __future__ import annotations

# Unicode white space trimmed from segment text (RE2 syntax), matching the
# characters listed in spendlens.functions.text.
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _analysis_ctes(source: str, keys: list[str]) -> str:
    """CTEs from a rollup relation ``source`` to ``scored`` for segment key ``keys``."""
    k = ", ".join(keys)
    cleaned = ",\n    ".join(
        (_strip(f"upper({c})") if c == "country_code" else _strip(c)) + f" AS {c}" for c in keys
    )
    not_blank = " AND ".join(f"{c} IS NOT NULL AND {c} <> '' AND lower({c}) <> 'nan'" for c in keys)
    using = ", ".join(["campaign_id", *keys])
    return f"""
src AS ({source}),
cleaned AS (
  SELECT CAST(day AS DATE) AS day,
    CAST(date_trunc('week', CAST(day AS DATE)) AS DATE) AS week,
    {cleaned},
    campaign_id, app_id,
    coalesce(CASE WHEN isnan(spend) THEN NULL ELSE spend END, 0.0) AS spend,
    coalesce(CASE WHEN isnan(goal_events) THEN NULL ELSE goal_events END, 0.0) AS goal_events,
    impressions, imp_devices
  FROM src
),
paid AS (SELECT * FROM cleaned WHERE spend > 0 AND {not_blank}),
seg_counts AS (
  SELECT campaign_id, count(*) AS n_segments FROM (SELECT DISTINCT campaign_id, {k} FROM paid) GROUP BY campaign_id
),
eligible AS (SELECT p.* FROM paid p JOIN seg_counts c USING (campaign_id) WHERE c.n_segments >= 2),
base AS (
  SELECT campaign_id, sum(spend) AS camp_spend, sum(goal_events) AS camp_evs,
    CAST(sum(impressions) AS BIGINT) AS camp_imps, CAST(sum(imp_devices) AS BIGINT) AS camp_devices,
    CAST(count(DISTINCT day) AS BIGINT) AS camp_active_days,
    sum(spend) / NULLIF(sum(goal_events), 0) AS camp_cpa,
    sum(goal_events) / NULLIF(sum(impressions), 0) AS camp_ev_rate
  FROM eligible GROUP BY campaign_id
  HAVING sum(spend) >= 100 AND sum(goal_events) >= 1
),
totals AS (
  SELECT t.*, b.camp_spend, b.camp_evs, b.camp_imps, b.camp_cpa, b.camp_ev_rate
  FROM (
    SELECT campaign_id, app_id, {k}, sum(spend) AS attr_spend, sum(goal_events) AS attr_evs,
      CAST(sum(impressions) AS BIGINT) AS attr_imps, CAST(sum(imp_devices) AS BIGINT) AS attr_devices,
      CAST(count(DISTINCT day) AS BIGINT) AS active_days, CAST(count(DISTINCT week) AS BIGINT) AS active_weeks
    FROM eligible WHERE app_id IS NOT NULL GROUP BY campaign_id, app_id, {k}
  ) t JOIN base b USING (campaign_id)
),
eff1 AS (
  SELECT *,
    CASE WHEN attr_evs = 0 AND attr_spend > 0 THEN CAST('Infinity' AS DOUBLE)
         ELSE attr_spend / NULLIF(attr_evs, 0) END AS segment_cpa,
    100.0 * attr_spend / NULLIF(camp_spend, 0) AS spend_share_pct,
    100.0 * attr_evs / NULLIF(camp_evs, 0) AS event_share_pct,
    attr_evs / NULLIF(attr_imps, 0) AS raw_ev_rate,
    (attr_evs + 100.0 * camp_ev_rate) / (attr_imps + 100.0) AS smoothed_ev_rate,
    attr_imps * camp_ev_rate AS expected_events_at_campaign_rate,
    attr_spend - attr_evs * camp_cpa AS excess_spend_vs_campaign_cpa
  FROM totals
),
eff AS (
  SELECT *,
    segment_cpa / NULLIF(camp_cpa, 0) AS cpa_ratio,
    event_share_pct / NULLIF(spend_share_pct, 0) AS event_to_spend_share_ratio,
    smoothed_ev_rate / NULLIF(camp_ev_rate, 0) AS smoothed_rate_ratio,
    expected_events_at_campaign_rate - attr_evs AS event_gap_vs_campaign_rate
  FROM eff1
),
day_rates AS (
  SELECT day, campaign_id, sum(spend) AS camp_day_spend, sum(goal_events) AS camp_day_evs,
    CAST(sum(impressions) AS BIGINT) AS camp_day_imps,
    sum(goal_events) / NULLIF(sum(impressions), 0) AS camp_day_ev_rate
  FROM eligible GROUP BY day, campaign_id
),
day_flags AS (
  SELECT d.day, d.campaign_id, {", ".join("d." + c for c in keys)}, d.day_spend, d.day_evs, d.day_imps, r.camp_day_ev_rate,
    (d.day_evs + 100.0 * r.camp_day_ev_rate) / (d.day_imps + 100.0) AS day_smoothed_ev_rate,
    coalesce(d.day_imps >= 30 AND (d.day_evs + 100.0 * r.camp_day_ev_rate) / (d.day_imps + 100.0) < r.camp_day_ev_rate * 0.75 * (1 - 1e-12), false) AS bad_day
  FROM (
    SELECT day, campaign_id, {k}, sum(spend) AS day_spend, sum(goal_events) AS day_evs, CAST(sum(impressions) AS BIGINT) AS day_imps
    FROM eligible GROUP BY day, campaign_id, {k}
  ) d LEFT JOIN day_rates r USING (day, campaign_id)
),
consistency AS (
  SELECT campaign_id, {k}, CAST(count(*) AS BIGINT) AS observed_days, CAST(count_if(bad_day) AS BIGINT) AS bad_days,
    median(day_spend) AS median_day_spend, count_if(bad_day) / count(*) AS bad_day_share
  FROM day_flags GROUP BY campaign_id, {k}
),
scored AS (
  SELECT e.campaign_id, e.app_id, {", ".join("e." + c for c in keys)},
    attr_spend, attr_evs, attr_imps, attr_devices, active_days, active_weeks,
    camp_spend, camp_evs, camp_imps, camp_cpa, camp_ev_rate,
    segment_cpa, cpa_ratio, spend_share_pct, event_share_pct, event_to_spend_share_ratio, raw_ev_rate,
    smoothed_ev_rate, smoothed_rate_ratio, expected_events_at_campaign_rate, event_gap_vs_campaign_rate,
    excess_spend_vs_campaign_cpa,
    coalesce(c.observed_days, 0) AS observed_days, coalesce(c.bad_days, 0) AS bad_days, c.median_day_spend,
    coalesce(c.bad_day_share, 0.0) AS bad_day_share,
    (coalesce(attr_spend >= 5, false) AND coalesce(attr_imps >= 100, false)
     AND coalesce(spend_share_pct >= 1, false) AND coalesce(active_days >= 3, false)
     AND coalesce(cpa_ratio >= 3, false)
     AND (coalesce(smoothed_rate_ratio <= 0.75, false)
          OR coalesce(event_to_spend_share_ratio <= 0.60 AND spend_share_pct >= 1, false))
     AND coalesce(c.bad_days, 0) >= 3 AND coalesce(c.bad_day_share, 0.0) >= CAST(0.67 AS DOUBLE)
     AND coalesce(excess_spend_vs_campaign_cpa > 0, false)) AS robust_underperf
  FROM eff e LEFT JOIN consistency c USING ({using})
),
flagged AS (SELECT * FROM scored WHERE robust_underperf),
cuts AS (
  SELECT *, CAST(CASE
      WHEN coalesce(cpa_ratio >= 4 AND smoothed_rate_ratio <= 0.35 AND event_to_spend_share_ratio <= 0.30, false) THEN 50
      WHEN coalesce(cpa_ratio >= 3 AND smoothed_rate_ratio <= 0.60 AND bad_days >= 3, false) THEN 35
      ELSE 25 END AS INTEGER) AS recommended_cut_pct
  FROM flagged
),
proj1 AS (
  SELECT *, recommended_cut_pct / 100.0 * attr_spend AS saved_spend_cut_only,
    recommended_cut_pct / 100.0 * attr_evs AS lost_events_cut_only,
    camp_spend - attr_spend AS good_spend, camp_evs - attr_evs AS good_events
  FROM cuts
),
proj2 AS (
  SELECT *, camp_spend - saved_spend_cut_only AS campaign_spend_after_cut_only,
    camp_evs - lost_events_cut_only AS campaign_events_after_cut_only,
    good_spend / NULLIF(good_events, 0) AS good_cpa
  FROM proj1
),
proj3 AS (
  SELECT *, campaign_spend_after_cut_only / NULLIF(campaign_events_after_cut_only, 0) AS campaign_cpa_after_cut_only,
    saved_spend_cut_only / NULLIF(good_cpa, 0) AS regained_events_if_reallocated
  FROM proj2
),
proj4 AS (
  SELECT *, camp_evs - lost_events_cut_only + coalesce(regained_events_if_reallocated, 0.0) AS campaign_events_after_realloc
  FROM proj3
),
projection AS (
  SELECT *, camp_spend / NULLIF(campaign_events_after_realloc, 0) AS campaign_cpa_after_realloc,
    100.0 * (camp_cpa - camp_spend / NULLIF(campaign_events_after_realloc, 0)) / NULLIF(camp_cpa, 0) AS cpa_improvement_pct_realloc
  FROM proj4
),
labels AS (
  SELECT campaign_id, {" || ' + ' || ".join(keys)} AS label FROM flagged
),
seg_values AS (
  SELECT f.campaign_id, f.n_segments, l.segment_values FROM
    (SELECT campaign_id, CAST(count(*) AS BIGINT) AS n_segments FROM flagged GROUP BY campaign_id) f
    JOIN (SELECT campaign_id, array_to_string(list_sort(list(DISTINCT label))[1:12], ', ') AS segment_values
          FROM labels GROUP BY campaign_id) l USING (campaign_id)
),
camp1 AS (
  SELECT campaign_id, max(camp_spend) AS total_spend, max(camp_evs) AS total_events, max(camp_cpa) AS current_cpa,
    sum(attr_spend) AS targeted_spend, sum(attr_evs) AS targeted_events,
    sum(saved_spend_cut_only) AS saved_spend, sum(lost_events_cut_only) AS lost_events
  FROM projection GROUP BY campaign_id
),
camp2 AS (
  SELECT *, total_spend - targeted_spend AS remaining_spend, total_events - targeted_events AS remaining_events,
    (total_spend - targeted_spend) / NULLIF(total_events - targeted_events, 0) AS remaining_cpa
  FROM camp1
),
camp3 AS (
  SELECT *, saved_spend / NULLIF(remaining_cpa, 0) AS regained_events_if_reallocated FROM camp2
),
camp4 AS (
  SELECT *, total_events - lost_events + coalesce(regained_events_if_reallocated, 0.0) AS events_after_realloc FROM camp3
),
plans AS (
  SELECT c.campaign_id, v.n_segments, v.segment_values, total_spend, total_events, current_cpa,
    targeted_spend, targeted_events, saved_spend, lost_events,
    100.0 * targeted_spend / NULLIF(total_spend, 0) AS targeted_spend_pct,
    100.0 * targeted_events / NULLIF(total_events, 0) AS targeted_event_pct,
    targeted_spend / NULLIF(targeted_events, 0) AS targeted_cpa,
    100.0 * saved_spend / NULLIF(total_spend, 0) AS spend_reduction_pct,
    100.0 * lost_events / NULLIF(total_events, 0) AS event_loss_pct_cut_only,
    (total_spend - saved_spend) / NULLIF(total_events - lost_events, 0) AS cpa_after_cut_only,
    remaining_spend, remaining_events, remaining_cpa, regained_events_if_reallocated, events_after_realloc,
    total_spend / NULLIF(events_after_realloc, 0) AS cpa_after_realloc,
    100.0 * (current_cpa - total_spend / NULLIF(events_after_realloc, 0)) / NULLIF(current_cpa, 0) AS cpa_improvement_pct_realloc
  FROM camp4 c JOIN seg_values v USING (campaign_id)
),
top_campaigns AS (
  SELECT * FROM plans
  ORDER BY round(cpa_improvement_pct_realloc, 9) DESC NULLS LAST, round(saved_spend, 9) DESC NULLS LAST, campaign_id LIMIT 15
),
grid AS (
  SELECT CAST(row_number() OVER (ORDER BY a.i, b.i, c.i, d.i, e.i) - 1 AS INTEGER) AS grid_id,
    a.v AS min_cpa_ratio, b.v AS max_smoothed_rate_ratio, CAST(c.v AS BIGINT) AS min_imps,
    d.v AS min_spend_share_pct, e.v AS min_bad_day_share
  FROM (SELECT * FROM (VALUES (0, 3.0::DOUBLE), (1, 4.0), (2, 5.0), (3, 6.0)) t(i, v)) a,
       (SELECT * FROM (VALUES (0, 0.5::DOUBLE), (1, 0.6), (2, 0.75)) t(i, v)) b,
       (SELECT * FROM (VALUES (0, 100), (1, 200), (2, 500)) t(i, v)) c,
       (SELECT * FROM (VALUES (0, 1.0::DOUBLE), (1, 2.0), (2, 5.0)) t(i, v)) d,
       (SELECT * FROM (VALUES (0, 0.67::DOUBLE), (1, 0.75)) t(i, v)) e
),
candidates AS (
  SELECT g.grid_id, s.campaign_id, s.app_id, {", ".join("s." + c for c in keys)}, s.attr_spend, s.attr_evs
  FROM scored s JOIN grid g
    ON coalesce(s.attr_imps >= g.min_imps, false) AND coalesce(s.spend_share_pct >= g.min_spend_share_pct, false)
   AND coalesce(s.bad_day_share >= g.min_bad_day_share, false) AND coalesce(s.excess_spend_vs_campaign_cpa > 0, false)
   AND coalesce(s.cpa_ratio >= g.min_cpa_ratio, false)
   AND (coalesce(s.smoothed_rate_ratio <= g.max_smoothed_rate_ratio, false)
        OR coalesce(s.event_to_spend_share_ratio <= 0.60, false))
),
backtest AS (
  SELECT g.*, CAST(coalesce(m.n, 0) AS BIGINT) AS n_segments, CAST(coalesce(m.nc, 0) AS BIGINT) AS n_campaigns,
    100.0 * (0.5 * coalesce(m.s, 0.0)) / greatest(t.ts, 1e-9) AS spend_saved_pct,
    100.0 * (0.5 * coalesce(m.e, 0.0)) / greatest(t.te, 1e-9) AS event_loss_pct,
    100.0 * (0.5 * coalesce(m.e, 0.0)) / greatest(t.te, 1e-9) <= 5.0 AS feasible
  FROM grid g
  LEFT JOIN (SELECT grid_id, count(*) AS n, count(DISTINCT campaign_id) AS nc, sum(attr_spend) AS s, sum(attr_evs) AS e
             FROM candidates GROUP BY grid_id) m USING (grid_id)
  CROSS JOIN (SELECT coalesce(sum(attr_spend), 0.0) AS ts, coalesce(sum(attr_evs), 0.0) AS te FROM scored) t
)"""


_STORED = "SELECT * FROM rollup_batches"
_STORED_KEYS = ["country_code", "source_id", "instl"]
_SK = ", ".join(_STORED_KEYS)
_STORED_CTES = "WITH " + _analysis_ctes(_STORED, _STORED_KEYS).strip()


def _stored(select: str) -> str:
    return f"{_STORED_CTES}\n{select}"


PAID_ROWS_SQL = _stored(
    f"SELECT day, week, {_SK}, campaign_id, app_id, spend, goal_events, impressions, imp_devices FROM paid"
)
CAMPAIGN_SEGMENT_COUNTS_SQL = _stored("SELECT campaign_id, CAST(n_segments AS BIGINT) AS n_segments FROM seg_counts")
REMOVED_CAMPAIGNS_SQL = _stored("SELECT campaign_id, CAST(n_segments AS BIGINT) AS n_segments FROM seg_counts WHERE n_segments < 2")
CAMPAIGN_BASELINE_SQL = _stored(
    "SELECT campaign_id, camp_spend, camp_evs, camp_imps, camp_devices, camp_active_days, camp_cpa, camp_ev_rate FROM base"
)
SEGMENT_TOTALS_SQL = _stored(f"SELECT * FROM totals")
SEGMENT_EFFICIENCY_SQL = _stored(
    f"SELECT campaign_id, app_id, {_SK}, segment_cpa, cpa_ratio, spend_share_pct, event_share_pct, "
    "event_to_spend_share_ratio, raw_ev_rate, smoothed_ev_rate, smoothed_rate_ratio, "
    "expected_events_at_campaign_rate, event_gap_vs_campaign_rate, excess_spend_vs_campaign_cpa FROM eff"
)
CAMPAIGN_DAY_RATES_SQL = _stored("SELECT * FROM day_rates")
SEGMENT_DAY_FLAGS_SQL = _stored("SELECT * FROM day_flags")
SEGMENT_CONSISTENCY_SQL = _stored("SELECT * FROM consistency")
SEGMENTS_SCORED_SQL = _stored("SELECT * FROM scored")
FLAGGED_SEGMENTS_SQL = _stored(
    f"SELECT campaign_id, app_id, {_SK}, attr_spend, attr_evs, attr_imps, spend_share_pct, event_share_pct, cpa_ratio, "
    "smoothed_rate_ratio, event_to_spend_share_ratio, excess_spend_vs_campaign_cpa, bad_days, observed_days, bad_day_share "
    "FROM flagged"
)
CUT_SIZING_SQL = _stored(
    f"SELECT campaign_id, app_id, {_SK}, cpa_ratio, smoothed_rate_ratio, event_to_spend_share_ratio, bad_days, "
    "recommended_cut_pct FROM cuts"
)
SEGMENT_CUT_PROJECTION_SQL = _stored(
    f"SELECT campaign_id, app_id, {_SK}, recommended_cut_pct, saved_spend_cut_only, lost_events_cut_only, "
    "campaign_spend_after_cut_only, campaign_events_after_cut_only, campaign_cpa_after_cut_only, good_spend, "
    "good_events, good_cpa, regained_events_if_reallocated, campaign_events_after_realloc, "
    "campaign_cpa_after_realloc, cpa_improvement_pct_realloc FROM projection"
)


def _decimal_text(expr: str, digits: int) -> str:
    scale = 10**digits
    rounded = f"(round_even(({expr}) * {scale}, 0) / {scale})"
    return f"(CASE WHEN {expr} IS NULL THEN 'nan' ELSE CAST({rounded} AS VARCHAR) END)"


_PROOF = (
    "'spend_share=' || " + _decimal_text("spend_share_pct", 1) + " || '%, event_share=' || "
    + _decimal_text("event_share_pct", 1) + " || '%, cpa_ratio=' || " + _decimal_text("cpa_ratio", 2)
    + " || 'x, smoothed_rate_ratio=' || " + _decimal_text("smoothed_rate_ratio", 2)
    + " || 'x, bad_days=' || CAST(bad_days AS VARCHAR) || '/' || CAST(observed_days AS VARCHAR)"
)
_ACTION = "'Decrease segment spend by ' || CAST(recommended_cut_pct AS VARCHAR) || '%'"

EVIDENCE_TEXT_SQL = _stored(f"SELECT campaign_id, app_id, {_SK}, {_PROOF} AS proof, {_ACTION} AS action FROM cuts")


def _experiment_select(keys: list[str]) -> str:
    k = ", ".join(keys)
    return (
        f"SELECT campaign_id, app_id, {k}, {_PROOF} AS proof, {_ACTION} AS action, attr_spend, attr_evs, segment_cpa, "
        "camp_cpa, cpa_ratio, spend_share_pct, event_share_pct, bad_days, observed_days, saved_spend_cut_only, "
        "lost_events_cut_only, campaign_cpa_after_cut_only, campaign_cpa_after_realloc, cpa_improvement_pct_realloc "
        f"FROM projection ORDER BY round(cpa_improvement_pct_realloc, 9) DESC NULLS LAST, round(saved_spend_cut_only, 9) DESC NULLS LAST, "
        f"campaign_id, app_id, {k}"
    )


EXPERIMENT_SEGMENTS_SQL = _stored(_experiment_select(_STORED_KEYS))
SEGMENT_VALUES_SQL = _stored("SELECT * FROM seg_values")
EXPERIMENT_CAMPAIGNS_SQL = _stored(
    "SELECT * FROM plans ORDER BY round(cpa_improvement_pct_realloc, 9) DESC NULLS LAST, round(saved_spend, 9) DESC NULLS LAST, campaign_id"
)
PAID_ROWS_FLAGGED_SQL = _stored(
    f"SELECT e.day, e.week, e.campaign_id, e.app_id, {', '.join('e.' + c for c in _STORED_KEYS)}, e.spend, e.goal_events, "
    "coalesce(s.robust_underperf, false) AS flag FROM eligible e "
    f"LEFT JOIN scored s ON e.campaign_id = s.campaign_id AND e.app_id = s.app_id AND "
    + " AND ".join(f"e.{c} = s.{c}" for c in _STORED_KEYS)
)
WEEKLY_SUMMARY_SQL = _stored(
    f"""SELECT week, sum(spend) AS total_spend, sum(goal_events) AS total_events,
  sum(CASE WHEN flag THEN spend ELSE 0.0 END) AS under_spend,
  sum(CASE WHEN flag THEN goal_events ELSE 0.0 END) AS under_events,
  100.0 * sum(CASE WHEN flag THEN spend ELSE 0.0 END) / NULLIF(sum(spend), 0) AS pct_spend_under,
  100.0 * sum(CASE WHEN flag THEN goal_events ELSE 0.0 END) / NULLIF(sum(goal_events), 0) AS pct_events_under
FROM (SELECT e.week, e.spend, e.goal_events, coalesce(s.robust_underperf, false) AS flag FROM eligible e
      LEFT JOIN scored s ON e.campaign_id = s.campaign_id AND e.app_id = s.app_id AND {" AND ".join(f"e.{c} = s.{c}" for c in _STORED_KEYS)})
WHERE EXISTS (SELECT 1 FROM scored)
GROUP BY week ORDER BY week"""
)
RUN_SUMMARY_SQL = _stored(
    """SELECT 'source_id_instl' AS dimension_name, 'source_id + instl' AS dimension_label, 'CPA' AS goal_type,
  true AS include_country_code, DATE '2026-02-02' AS start_date, DATE '2026-03-01' AS end_date,
  (SELECT CAST(count(*) AS BIGINT) FROM rollup_batches) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM eligible) AS paid_rows_after_cleaning,
  (SELECT CAST(count(DISTINCT campaign_id) AS BIGINT) FROM eligible) AS campaigns,
  (SELECT CAST(count(*) AS BIGINT) FROM scored) AS segments,
  (SELECT CAST(count(*) AS BIGINT) FROM flagged) AS flagged_segments,
  (SELECT CAST(count(DISTINCT campaign_id) AS BIGINT) FROM flagged) AS flagged_campaigns,
  (SELECT coalesce(sum(attr_spend), 0.0) FROM scored) AS total_spend,
  (SELECT coalesce(sum(attr_evs), 0.0) FROM scored) AS total_events,
  (SELECT coalesce(sum(attr_spend), 0.0) FROM flagged) AS flagged_spend,
  (SELECT coalesce(sum(attr_evs), 0.0) FROM flagged) AS flagged_events,
  100.0 * (SELECT coalesce(sum(attr_spend), 0.0) FROM flagged) / NULLIF((SELECT coalesce(sum(attr_spend), 0.0) FROM scored), 0) AS flagged_spend_pct,
  100.0 * (SELECT coalesce(sum(attr_evs), 0.0) FROM flagged) / NULLIF((SELECT coalesce(sum(attr_evs), 0.0) FROM scored), 0) AS flagged_event_pct,
  (SELECT CAST(count(*) AS BIGINT) FROM flagged) AS experiment_rows"""
)
THRESHOLD_GRID_SQL = _stored("SELECT * FROM grid ORDER BY grid_id")
THRESHOLD_CANDIDATES_SQL = _stored("SELECT * FROM candidates")
THRESHOLD_BACKTEST_SQL = _stored("SELECT * FROM backtest ORDER BY feasible DESC, round(spend_saved_pct, 9) DESC, grid_id")
RECOMMENDED_THRESHOLDS_SQL = _stored(
    "SELECT * FROM backtest WHERE feasible ORDER BY round(spend_saved_pct, 9) DESC, grid_id LIMIT 1"
)
WORST_CAMPAIGN_DRILLDOWN_SQL = _stored(
    f"""SELECT campaign_id, app_id, {_SK}, CASE WHEN robust_underperf THEN 'recommended_cut' ELSE 'other_segment' END AS flag,
  attr_spend, attr_evs, segment_cpa, camp_cpa, cpa_ratio, spend_share_pct, event_share_pct, event_to_spend_share_ratio,
  smoothed_rate_ratio, bad_days, observed_days, bad_day_share
FROM scored WHERE campaign_id IN (SELECT campaign_id FROM top_campaigns)
ORDER BY robust_underperf DESC, campaign_id, round(spend_share_pct, 9) DESC NULLS LAST, {_SK}, app_id"""
)
TOP_SEGMENTS_PER_CAMPAIGN_SQL = _stored(
    f"""SELECT r.campaign_id, r.app_id, {', '.join('r.' + c for c in _STORED_KEYS)}, CAST(r.segment_rank AS INTEGER) AS segment_rank,
  {" || ' + ' || ".join('r.' + c for c in _STORED_KEYS)} || CASE WHEN r.robust_underperf THEN ' *' ELSE '' END AS label,
  r.spend_share_pct, coalesce(r.event_share_pct, 0.0) AS event_share_pct,
  t.targeted_spend_pct, t.targeted_event_pct, t.cpa_improvement_pct_realloc
FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY round(spend_share_pct, 9) DESC NULLS LAST, {_SK}, app_id) AS segment_rank
      FROM scored WHERE campaign_id IN (SELECT campaign_id FROM top_campaigns)) r
JOIN top_campaigns t USING (campaign_id)
WHERE r.segment_rank <= 8"""
)
SHARE_SCATTER_DATA_SQL = _stored(
    f"""SELECT campaign_id, app_id, {_SK}, spend_share_pct, coalesce(event_share_pct, 0.0) AS event_share_pct,
  robust_underperf AS flagged,
  least(greatest(500.0 * attr_spend / (SELECT greatest(coalesce(max(attr_spend), 0.0), 1e-9) FROM scored
                                       WHERE campaign_id IN (SELECT campaign_id FROM top_campaigns)), 20.0), 500.0) AS marker_size,
  (SELECT greatest(max(spend_share_pct), max(coalesce(event_share_pct, 0.0))) FROM scored
   WHERE campaign_id IN (SELECT campaign_id FROM top_campaigns)) AS axis_limit
FROM scored WHERE campaign_id IN (SELECT campaign_id FROM top_campaigns)"""
)



def _money(x: str) -> str:
    return f"'$' || format('{{:,.0f}}', coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, 0.0))"


def _count(x: str) -> str:
    return f"format('{{:,}}', CAST(round_even(coalesce({x}, 0.0), 0) AS BIGINT))"


def _pct(x: str) -> str:
    return f"format('{{:.1f}}', coalesce(CAST({x} AS DOUBLE), 0.0)) || '%'"


def _efficiency(x: str, infinite: str = "false") -> str:
    return (
        f"CASE WHEN isinf({x}) OR coalesce({infinite}, false) THEN 'Inf' "
        f"ELSE '$' || format('{{:,.2f}}', coalesce({x}, 0.0)) END"
    )


PROPOSAL_TABLE_SQL = _stored(
    f"""SELECT CAST(row_number() OVER (ORDER BY round(cpa_improvement_pct_realloc, 9) DESC NULLS LAST, round(saved_spend, 9) DESC NULLS LAST, campaign_id) AS INTEGER) AS proposal_rank,
  CAST(campaign_id AS VARCHAR) AS campaign, segment_values AS segments, 'Cut recommended segments' AS action,
  {_money("targeted_spend")} AS segment_spend, {_count("targeted_events")} AS segment_events,
  {_efficiency("targeted_cpa", "targeted_spend > 0 AND coalesce(targeted_events, 0) = 0")} AS segment_cpa,
  {_money("saved_spend")} AS saved_spend, {_count("lost_events")} AS reduced_events,
  {_efficiency("current_cpa")} AS current_cpa, {_pct("cpa_improvement_pct_realloc")} AS est_lift
FROM plans ORDER BY proposal_rank LIMIT 5"""
)
FINDINGS_ROW_SQL = f"""WITH s AS ({RUN_SUMMARY_SQL})
SELECT {_count("flagged_segments")} AS flagged_segments, {_count("flagged_campaigns")} AS flagged_campaigns,
  {_money("flagged_spend")} AS flagged_spend, {_pct("flagged_spend_pct")} AS flagged_spend_pct,
  {_pct("flagged_event_pct")} AS flagged_event_pct
FROM s"""

STORED_ROLLUP_RELOAD_SQL = "SELECT * FROM rollup_batches WHERE batch_number IN (0, 1, 2, 3)"
STORED_ROLLUP_VALIDATION_SQL = """SELECT batch_number, day, country_code, source_id, instl, campaign_id, app_id,
  CAST(sum(n) AS BIGINT) AS n_rows, count(*) = 1 AS identical
FROM (SELECT batch_number, day, country_code, source_id, instl, campaign_id, app_id, spend, goal_events, impressions,
             imp_devices, count(*) AS n
      FROM rollup_batches GROUP BY ALL)
GROUP BY batch_number, day, country_code, source_id, instl, campaign_id, app_id
HAVING sum(n) > 1"""


# Raw-log jobs.  Run window 2026-03-02..2026-03-15, 7-day batches, 7-day buffer.

_GOALS = """
goal_lists AS (
  SELECT id AS campaign_id, goal_type, goal_events AS g,
    goal_events IS NOT NULL AND json_valid(goal_events) AND json_type(goal_events) = 'ARRAY'
      AND NOT list_contains(list_transform(from_json(goal_events, '["json"]'), lambda x: json_type(x) = 'OBJECT'), false)
      AS parseable
  FROM campaigns
),
goal_entries AS (
  SELECT campaign_id, goal_type,
    TRY_CAST(json_extract_string(item, '$.event_id') AS INTEGER) AS event_id,
    TRY_CAST(json_extract_string(item, '$.weight') AS DOUBLE) AS weight
  FROM (SELECT campaign_id, goal_type, unnest(from_json(g, '["json"]')) AS item FROM goal_lists WHERE parseable)
),
repeated AS (
  SELECT DISTINCT campaign_id FROM goal_entries WHERE event_id IS NOT NULL
  GROUP BY campaign_id, event_id HAVING count(*) > 1
),
cpa_ids AS (
  SELECT id AS campaign_id FROM campaigns WHERE goal_type = 'CPA' AND id NOT IN (SELECT campaign_id FROM repeated)
),
weights AS (
  SELECT campaign_id, event_id, weight FROM goal_entries
  WHERE goal_type = 'CPA' AND event_id IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM cpa_ids)
),
cpi_ids AS (SELECT id AS campaign_id FROM campaigns WHERE goal_type = 'CPI'),
cal AS (
  SELECT b AS batch_number,
    strftime(DATE '2026-03-02' + INTERVAL (__BD__ * b) DAY, '%Y-%m-%d') || '-00' AS lo,
    strftime(least(DATE '2026-03-02' + INTERVAL (__BD__ * b + __BD__ - 1) DAY, DATE '2026-03-15'), '%Y-%m-%d') || '-23' AS bid_hi,
    strftime(least(DATE '2026-03-02' + INTERVAL (__BD__ * b + __BD__ - 1) DAY, DATE '2026-03-15') + INTERVAL 7 DAY, '%Y-%m-%d') || '-23' AS ev_hi
  FROM range(0, __NB__) t(b)
)"""

_CONVERSIONS = """
conv AS (
  SELECT c.batch_number, e.campaign_id, e.trans_id, sum(w.weight) AS event_total, count(*) AS n_events
  FROM app_events e JOIN weights w ON e.campaign_id = w.campaign_id AND e.event_id = w.event_id
  JOIN cal c ON e.dt BETWEEN c.lo AND c.ev_hi
  WHERE e.trans_id IS NOT NULL AND w.weight IS NOT NULL
  GROUP BY ALL
),
inst AS (
  SELECT c.batch_number, i.campaign_id, i.trans_id, CAST(count(*) AS BIGINT) AS install_total
  FROM installs i JOIN cal c ON i.dt BETWEEN c.lo AND c.ev_hi
  WHERE i.install_created IS NOT NULL AND i.trans_id IS NOT NULL AND i.campaign_id IN (SELECT campaign_id FROM cpi_ids)
  GROUP BY ALL
)"""


def _imp_dims() -> str:
    return """element_at(bid_request_info, 'ctry2')[1] AS country_code, CAST(source_id AS VARCHAR) AS source_id,
    element_at(bid_request_info, 'zip')[1] AS zip, element_at(bid_request_info, 'device_type')[1] AS device_type,
    element_at(bid_request_info, 'network_type')[1] AS network_type, element_at(bid_request_info, 'region_code')[1] AS region_code,
    element_at(impression_args, 'w')[1] AS wait, element_at(impression_args, 'instl')[1] AS instl,
    element_at(req_info, 'rewarded')[1] AS rewarded, coalesce(element_at(req_info, 'skippable')[1], 'false') AS skippable,
    element_at(bid_imp_info, 'has_video')[1] AS has_video, element_at(bid_imp_info, 'has_banner')[1] AS has_banner,
    element_at(impression_args, 'h')[1] AS h, element_at(bid_imp_info, 'is_native')[1] AS is_native,
    element_at(bid_imp_info, 'tps')[1] AS tps, element_at(bid_imp_info, 'ask_sup')[1] AS ask_sup,
    element_at(bid_imp_info, 'pcta_sup')[1] AS pcta_sup"""


_IMPS = f"""
imps AS (
  SELECT dt, substr(dt, 1, 10) AS day, trans_id, campaign_id, app_id, device_id,
    impression_price * (1 + fee) / 1000 AS cost,
    CAST(floor(date_diff('day', DATE '2026-03-02', CAST(substr(dt, 1, 10) AS DATE)) / __BD__) AS INTEGER) AS batch_number,
    {_imp_dims()}
  FROM impressions WHERE dt BETWEEN '2026-03-02-00' AND '2026-03-15-23'
)"""



def _log_ctes(batch_days: int = 7) -> str:
    """Goal, conversion and impression CTEs for the two-week run with batches of ``batch_days``."""
    n_batches = -(-14 // batch_days)
    text = "WITH " + ",".join([_GOALS.strip(), _CONVERSIONS.strip(), _IMPS.strip()])
    return text.replace("__BD__", str(batch_days)).replace("__NB__", str(n_batches))


_LOG_CTES = _log_ctes(7)


def _rollup_sql(keys: list[str], required: list[str], goal: str, campaigns_filter: str = "", batch_days: int = 7) -> str:
    k = ", ".join(keys)
    req = " AND ".join(f"i.{c} IS NOT NULL" for c in required) or "true"
    if goal == "CPA":
        ids, credit, join = "cpa_ids", "sum(c.event_total) AS goal_events", "conv"
        on = "c.batch_number = i.batch_number AND c.campaign_id = i.campaign_id AND c.trans_id = i.trans_id"
        select_credit = "c.event_total"
    else:
        ids, credit, join = "cpi_ids", "CAST(coalesce(sum(c.install_total), 0) AS BIGINT) AS total_installs", "inst"
        on = "c.batch_number = i.batch_number AND c.campaign_id = i.campaign_id AND c.trans_id = i.trans_id"
        select_credit = "c.install_total"
    return f"""{_log_ctes(batch_days)}
SELECT i.day, {", ".join("i." + c for c in keys)}, i.campaign_id, i.app_id, sum(i.cost) AS spend, {credit},
  CAST(count(i.trans_id) AS BIGINT) AS impressions, CAST(count(DISTINCT i.device_id) AS BIGINT) AS imp_devices
FROM imps i LEFT JOIN {join} c ON {on}
WHERE i.campaign_id IN (SELECT campaign_id FROM {ids}) AND {req} {campaigns_filter}
GROUP BY i.day, {", ".join("i." + c for c in keys)}, i.campaign_id, i.app_id"""


ROLLUP_CPA_SOURCE_SQL = _rollup_sql(["source_id"], ["source_id"], "CPA")
ROLLUP_CPI_SOURCE_SQL = _rollup_sql(["source_id"], ["source_id"], "CPI")
ROLLUP_CPA_COUNTRY_SOURCE_INSTL_SQL = _rollup_sql(["country_code", "source_id", "instl"], ["source_id", "instl"], "CPA")
ROLLUP_CPI_COUNTRY_SOURCE_INSTL_SQL = _rollup_sql(["country_code", "source_id", "instl"], ["source_id", "instl"], "CPI")
ROLLUP_CPA_COUNTRY_WAIT_SQL = _rollup_sql(["country_code", "wait"], ["wait"], "CPA")
ROLLUP_CPA_SKIPPABLE_REWARDED_SQL = _rollup_sql(["rewarded", "skippable"], ["rewarded"], "CPA")
_GEO = ["zip", "region_code", "device_type", "network_type"]
ROLLUP_CPA_GEO_DEVICE_SQL = _rollup_sql(_GEO, _GEO, "CPA")
_ALL = ["source_id", "zip", "device_type", "network_type", "region_code", "wait", "instl", "rewarded", "skippable",
        "has_video", "has_banner", "h", "is_native", "tps", "ask_sup", "pcta_sup"]
ROLLUP_CPA_ALL_DIMENSIONS_SQL = _rollup_sql(["country_code", *_ALL], [c for c in _ALL if c != "skippable"], "CPA")
ROLLUP_CPA_SHARD_SQL = _rollup_sql(["source_id"], ["source_id"], "CPA", "AND i.campaign_id % 2 = 1")
ROLLUP_CPA_DAILY_BATCHES_SQL = _rollup_sql(["source_id"], ["source_id"], "CPA", batch_days=1)
_ARRIVED_EARLY = "FROM (SELECT * FROM {} WHERE dt <= '2026-03-12-23')"
_FIRST_DAILY_ROLLUP = ROLLUP_CPA_DAILY_BATCHES_SQL.replace("FROM impressions", _ARRIVED_EARLY.format("impressions")).replace(
    "FROM app_events", _ARRIVED_EARLY.format("app_events")
)
ROLLUP_LATE_REFRESH_SQL = f"""SELECT l.*,
  CASE WHEN l.day <= '2026-03-05' THEN 'kept' WHEN l.day <= '2026-03-12' THEN 'recomputed' ELSE 'added' END AS state,
  f.goal_events AS first_goal_events
FROM ({ROLLUP_CPA_DAILY_BATCHES_SQL}) l LEFT JOIN ({_FIRST_DAILY_ROLLUP}) f
  ON l.day = f.day AND l.source_id = f.source_id AND l.campaign_id = f.campaign_id AND l.app_id IS NOT DISTINCT FROM f.app_id"""
ROLLUP_BATCH_ORDER_SQL = f"""WITH r AS ({ROLLUP_CPA_SOURCE_SQL})
SELECT CAST(floor(date_diff('day', DATE '2026-03-02', CAST(day AS DATE)) / 7) AS INTEGER) AS batch_number,
  row_number() OVER (PARTITION BY floor(date_diff('day', DATE '2026-03-02', CAST(day AS DATE)) / 7)
                     ORDER BY day, campaign_id, spend DESC NULLS LAST, source_id NULLS LAST, app_id NULLS LAST) AS row_in_batch,
  day, source_id, campaign_id, app_id, spend, goal_events, impressions, imp_devices
FROM r"""

CAMPAIGN_SCAN_SQL = "SELECT id AS campaign_id, application_id FROM campaigns WHERE goal_type = 'CPA' AND id % 2 = 1"
GOAL_WEIGHTS_SQL = f"{_LOG_CTES}\nSELECT campaign_id, event_id, weight FROM weights"
GOAL_LIST_VALIDATION_SQL = f"""{_LOG_CTES}
SELECT campaign_id, problem FROM (
  SELECT campaign_id, 'repeated_event_id' AS problem FROM repeated
    WHERE campaign_id IN (SELECT id FROM campaigns WHERE goal_type = 'CPA')
  UNION SELECT campaign_id, 'entry_without_id' FROM goal_entries WHERE goal_type = 'CPA' AND event_id IS NULL
  UNION SELECT campaign_id, 'entry_without_weight' FROM goal_entries
    WHERE goal_type = 'CPA' AND event_id IS NOT NULL AND weight IS NULL
  UNION SELECT campaign_id, 'no_entries' FROM goal_lists
    WHERE goal_type = 'CPA' AND (g IS NULL OR (parseable AND json_array_length(g) = 0))
  UNION SELECT campaign_id, 'unparseable' FROM goal_lists WHERE goal_type = 'CPA' AND g IS NOT NULL AND NOT parseable
)"""
WEIGHTED_CONVERSIONS_SQL = f"{_LOG_CTES}\nSELECT batch_number, campaign_id, trans_id, event_total, CAST(n_events AS BIGINT) AS n_events FROM conv"
INSTALL_COUNTS_SQL = f"{_LOG_CTES}\nSELECT * FROM inst"
ATTRIBUTED_IMPRESSIONS_SQL = f"""{_LOG_CTES}
SELECT i.batch_number, i.dt, i.campaign_id, i.app_id, i.trans_id, i.device_id, i.cost, c.event_total
FROM imps i LEFT JOIN conv c ON c.batch_number = i.batch_number AND c.campaign_id = i.campaign_id AND c.trans_id = i.trans_id
WHERE i.campaign_id IN (SELECT campaign_id FROM cpa_ids)"""
UNATTRIBUTED_CONVERSIONS_SQL = f"""{_LOG_CTES}
SELECT e.campaign_id, CAST(count(*) AS BIGINT) AS unmatched_events, sum(w.weight) AS unmatched_weight
FROM app_events e JOIN weights w ON e.campaign_id = w.campaign_id AND e.event_id = w.event_id
WHERE e.trans_id IS NOT NULL AND w.weight IS NOT NULL AND e.dt BETWEEN '2026-03-02-00' AND '2026-03-22-23'
  AND NOT EXISTS (
    SELECT 1 FROM imps i JOIN cal c ON c.batch_number = i.batch_number
    WHERE i.campaign_id = e.campaign_id AND i.trans_id = e.trans_id AND e.dt BETWEEN c.lo AND c.ev_hi)
GROUP BY e.campaign_id"""
UNATTRIBUTED_INSTALLS_SQL = f"""{_LOG_CTES}
SELECT s.campaign_id, CAST(count(*) AS BIGINT) AS unmatched_installs
FROM installs s
WHERE s.trans_id IS NOT NULL AND s.install_created IS NOT NULL AND s.dt BETWEEN '2026-03-02-00' AND '2026-03-22-23'
  AND s.campaign_id IN (SELECT campaign_id FROM cpi_ids)
  AND NOT EXISTS (
    SELECT 1 FROM imps i JOIN cal c ON c.batch_number = i.batch_number
    WHERE i.campaign_id = s.campaign_id AND i.trans_id = s.trans_id AND s.dt BETWEEN c.lo AND c.ev_hi)
GROUP BY s.campaign_id"""
IMPRESSION_SEGMENTS_SQL = f"""{_LOG_CTES}
SELECT dt, day, trans_id, campaign_id, app_id, device_id, cost, country_code, source_id, zip, device_type, network_type,
  region_code, wait, instl, rewarded, skippable, has_video, has_banner, h, is_native, tps, ask_sup, pcta_sup FROM imps"""
ATTRIBUTION_CALENDAR_SQL = """WITH cal AS (
  SELECT b AS batch_number, CAST(DATE '2026-03-02' + INTERVAL (10 * b) DAY AS DATE) AS bid_start,
    CAST(least(DATE '2026-03-02' + INTERVAL (10 * b + 9) DAY, DATE '2026-03-15') AS DATE) AS bid_end
  FROM range(0, 2) t(b)
), win AS (
  SELECT *, CAST(bid_end + INTERVAL 7 DAY AS DATE) AS event_end,
    strftime(bid_start, '%Y-%m-%d') || '-00' AS lo, strftime(bid_end, '%Y-%m-%d') || '-23' AS bid_hi,
    strftime(bid_end + INTERVAL 7 DAY, '%Y-%m-%d') || '-23' AS ev_hi
  FROM cal
)
SELECT CAST(batch_number AS INTEGER) AS batch_number, bid_start, bid_end, event_end,
  (SELECT CAST(count(*) AS BIGINT) FROM impressions i WHERE i.dt BETWEEN w.lo AND w.bid_hi) AS imp_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM app_events e WHERE e.dt BETWEEN w.lo AND w.ev_hi) AS event_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM installs s WHERE s.dt BETWEEN w.lo AND w.ev_hi) AS install_rows
FROM win w ORDER BY batch_number"""

_CPI_SOURCE_ROLLUP = (
    _rollup_sql(["source_id"], ["source_id"], "CPI").replace(_LOG_CTES, "").strip()
)
SEGMENTS_SCORED_CPI_SOURCE_SQL = (
    _LOG_CTES
    + ",\n"
    + _analysis_ctes(
        "SELECT day, source_id, campaign_id, app_id, spend, CAST(total_installs AS DOUBLE) AS goal_events, impressions, "
        f"imp_devices FROM ({_CPI_SOURCE_ROLLUP})",
        ["source_id"],
    ).strip()
    + "\nSELECT * FROM scored"
)



ATTRIBUTION_BUFFER_SWEEP_SQL = f"""{_LOG_CTES},
goals AS (
  SELECT campaign_id, 'CPA' AS goal_type FROM cpa_ids UNION ALL SELECT campaign_id, 'CPI' FROM cpi_ids
),
conversions AS (
  SELECT e.dt, e.campaign_id, e.trans_id, w.weight FROM app_events e JOIN weights w USING (campaign_id, event_id) WHERE w.weight IS NOT NULL
  UNION ALL
  SELECT dt, campaign_id, trans_id, 1.0 FROM installs WHERE install_created IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM cpi_ids)
),
numbered AS (SELECT row_number() OVER () AS imp, i.day, i.campaign_id, i.trans_id, g.goal_type FROM imps i JOIN goals g USING (campaign_id)),
credited AS (
  SELECT b AS buffer_days, n.goal_type, count(DISTINCT n.imp) AS n, sum(c.weight) AS w
  FROM range(31) t(b) JOIN numbered n ON true JOIN conversions c ON c.campaign_id = n.campaign_id AND c.trans_id = n.trans_id
    AND c.dt BETWEEN n.day || '-00' AND strftime(CAST(n.day AS DATE) + to_days(CAST(b AS INTEGER)), '%Y-%m-%d') || '-23'
  GROUP BY ALL
),
filled AS (
  SELECT g AS goal_type, CAST(b AS INTEGER) AS buffer_days, CAST(coalesce(c.n, 0) AS BIGINT) AS credited_impressions,
    CAST(coalesce(c.w, 0) AS DOUBLE) AS credited_events
  FROM (VALUES ('CPA'), ('CPI')) v(g) CROSS JOIN range(31) t(b) LEFT JOIN credited c ON c.goal_type = g AND c.buffer_days = b
)
SELECT *, 100.0 * credited_events / NULLIF((SELECT l.credited_events FROM filled l WHERE l.goal_type = f.goal_type AND l.buffer_days = 30), 0) AS pct_of_longest
FROM filled f"""


def _dimension_run(dimension: str, goal: str, select: str) -> str:
    """``select`` over the analysis of one single-dimension run; the log CTEs stand outside."""
    rollup = _rollup_sql([dimension], [] if dimension == "skippable" else [dimension], goal).replace(_LOG_CTES, "").strip()
    events = "CAST(total_installs AS DOUBLE)" if goal == "CPI" else "goal_events"
    source = f"SELECT day, {dimension}, campaign_id, app_id, spend, {events} AS goal_events, impressions, imp_devices FROM ({rollup})"
    return f"(WITH {_analysis_ctes(source, [dimension]).strip()}\n{select})"


_COMPARED = """SELECT '{goal}' AS goal_type, '{dimension}' AS dimension_name, (SELECT count(*) FROM src) AS raw_rows,
  (SELECT count(*) FROM eligible) AS paid_rows_after_cleaning, (SELECT count(DISTINCT campaign_id) FROM eligible) AS campaigns,
  count(*) AS segments, coalesce(count_if(robust_underperf), 0) AS flagged_segments,
  count(DISTINCT campaign_id) FILTER (robust_underperf) AS flagged_campaigns,
  coalesce(sum(attr_spend), 0) AS total_spend, coalesce(sum(attr_evs), 0) AS total_events,
  coalesce(sum(attr_spend) FILTER (robust_underperf), 0) AS flagged_spend,
  coalesce(sum(attr_evs) FILTER (robust_underperf), 0) AS flagged_events,
  100 * coalesce(sum(attr_spend) FILTER (robust_underperf), 0) / NULLIF(sum(attr_spend), 0) AS flagged_spend_pct,
  100 * coalesce(sum(attr_evs) FILTER (robust_underperf), 0) / NULLIF(sum(attr_evs), 0) AS flagged_event_pct,
  (SELECT coalesce(sum(saved_spend_cut_only), 0) FROM projection) AS saved_spend,
  (SELECT coalesce(sum(lost_events_cut_only), 0) FROM projection) AS lost_events
FROM scored"""
DIMENSION_COMPARISON_SQL = _LOG_CTES + "\n" + "\nUNION ALL\n".join(
    _dimension_run(d, goal, _COMPARED.format(goal=goal, dimension=d)) for goal in ("CPA", "CPI") for d in _ALL
)

_FLAGGED_VALUES = "\nUNION ALL\n".join(
    _dimension_run(d, "CPA", f"SELECT '{d}' AS dimension_name, campaign_id, app_id, {d} AS v, recommended_cut_pct AS pct FROM cuts") for d in _ALL
)
_IMPRESSION_VALUES = "\nUNION ALL\n".join(f"SELECT imp, campaign_id, app_id, cost, total, '{d}' AS dimension_name, {_strip(d)} AS v FROM credited" for d in _ALL)
COMBINED_DIMENSION_CUTS_SQL = f"""{_LOG_CTES},
cut_values AS ({_FLAGGED_VALUES}),
credited AS (
  SELECT row_number() OVER () AS imp, i.*, coalesce(c.event_total, 0) AS total
  FROM imps i LEFT JOIN conv c ON c.batch_number = i.batch_number AND c.campaign_id = i.campaign_id AND c.trans_id = i.trans_id
  WHERE i.cost > 0
),
met AS (
  SELECT i.imp, i.campaign_id, any_value(cost) AS cost, any_value(total) AS total, max(pct) AS largest, sum(pct) AS every
  FROM ({_IMPRESSION_VALUES}) i JOIN cut_values USING (dimension_name, campaign_id, app_id, v) GROUP BY i.imp, i.campaign_id
)
SELECT campaign_id, n_segments, n_dimensions, coalesce(saved_spend, 0) AS saved_spend, coalesce(lost_events, 0) AS lost_events,
  coalesce(saved_spend_separate, 0) AS saved_spend_separate
FROM (SELECT campaign_id, count(*) AS n_segments, count(DISTINCT dimension_name) AS n_dimensions FROM cut_values GROUP BY campaign_id)
LEFT JOIN (SELECT campaign_id, sum(cost * largest / 100) AS saved_spend, sum(total * largest / 100) AS lost_events,
  sum(cost * every / 100) AS saved_spend_separate FROM met GROUP BY campaign_id) USING (campaign_id)"""


def _run_from_logs_sql(keys: list[str], required: list[str], goal: str) -> str:
    """The experiment table of a run from raw logs, with the stored-rollup cleaning rules."""
    rollup = _rollup_sql(keys, required, goal).replace(_LOG_CTES, "").strip()
    measure = "CAST(total_installs AS DOUBLE)" if goal == "CPI" else "goal_events"
    source = (
        f"SELECT day, {', '.join(keys)}, campaign_id, app_id, spend, {measure} AS goal_events, impressions, imp_devices "
        f"FROM ({rollup})"
    )
    return _LOG_CTES + ",\n" + _analysis_ctes(source, keys).strip() + "\n" + _experiment_select(keys)


EXPERIMENT_RUN_CPA_SOURCE_SQL = _run_from_logs_sql(["source_id"], ["source_id"], "CPA")
EXPERIMENT_RUN_CPI_COUNTRY_SOURCE_INSTL_SQL = _run_from_logs_sql(
    ["country_code", "source_id", "instl"], ["source_id", "instl"], "CPI"
)
EXPERIMENT_RUN_CPA_COUNTRY_WAIT_SQL = _run_from_logs_sql(["country_code", "wait"], ["wait"], "CPA")
EXPERIMENT_RUN_CPI_SOURCE_SQL = _run_from_logs_sql(["source_id"], ["source_id"], "CPI")

ROLLUP_STORE_RESUME_SQL = f"""WITH r AS ({ROLLUP_CPA_COUNTRY_SOURCE_INSTL_SQL})
SELECT CAST(floor(date_diff('day', DATE '2026-03-02', CAST(day AS DATE)) / 7) AS INTEGER) AS batch_number,
  CAST(campaign_id % 2 AS INTEGER) AS shard, day, country_code, source_id, instl, campaign_id, app_id,
  spend, goal_events, impressions, imp_devices
FROM r"""

# The parameters of the CPA source run, as stored beside its results.
RUN_PROVENANCE_SQL = """SELECT ['source_id'] AS dimension_names, 'CPA' AS goal_type, false AS include_country_code,
  DATE '2026-03-02' AS start_date, DATE '2026-03-15' AS end_date,
  7 AS attribution_buffer_days, 7 AS batch_days, 2 AS campaign_shards,
  MAP {'min_campaign_spend': 100.0, 'min_events_campaign': 1.0, 'min_segment_spend': 5.0,
       'min_segment_imps': 100.0, 'min_spend_share_pct': 1.0, 'min_active_days': 3.0, 'min_bad_days': 3.0,
       'min_bad_days_ratio': 0.67, 'min_cpa_ratio': 3.0, 'min_campaign_segments': 2.0,
       'max_smoothed_rate_ratio': 0.75, 'max_event_to_spend_share_ratio': 0.6, 'k_attr_imps': 100.0,
       'default_cut_pct': 25.0, 'medium_cut_pct': 35.0, 'high_cut_pct': 50.0, 'max_event_loss_pct': 5.0}
    AS thresholds
FROM (SELECT count(*) FROM campaigns)"""

SEGMENT_BUDGET_PLAN_SQL = _stored(
    f"""SELECT campaign_id, app_id, {_SK}, current_spend, current_events, CAST(coalesce(pct, 0) AS INTEGER) AS cut_pct,
  current_spend * f AS planned_spend, current_events * f AS planned_events
FROM (SELECT *, CASE WHEN pct IS NOT NULL THEN 1 - pct / 100.0 ELSE 1 + sum(current_spend * coalesce(pct, 0) / 100.0) OVER c
        / sum(CASE WHEN pct IS NULL THEN current_spend END) OVER c END AS f
      FROM (SELECT e.campaign_id, e.app_id, {', '.join('e.' + c for c in _STORED_KEYS)}, sum(e.spend) AS current_spend,
              sum(e.goal_events) AS current_events, any_value(k.recommended_cut_pct) AS pct
            FROM eligible e LEFT JOIN cuts k USING (campaign_id, app_id, {_SK})
            WHERE e.campaign_id IN (SELECT campaign_id FROM cuts) GROUP BY ALL)
      WINDOW c AS (PARTITION BY campaign_id))"""
)

_LATER = f"""later AS (
  WITH {_analysis_ctes("SELECT * FROM rollup_batches WHERE day > '2026-02-15'", _STORED_KEYS).strip()}
  SELECT campaign_id, app_id, {_SK}, sum(spend) AS s, sum(goal_events) AS e FROM paid GROUP BY ALL
)"""
THRESHOLD_HOLDOUT_BACKTEST_SQL = f"""WITH {_LATER},
{_analysis_ctes("SELECT * FROM rollup_batches WHERE day <= '2026-02-15'", _STORED_KEYS).strip()},
total AS (SELECT coalesce(sum(l.s), 0) AS s, coalesce(sum(l.e), 0) AS e FROM scored LEFT JOIN later l USING (campaign_id, app_id, {_SK})),
held AS (
  SELECT grid_id, coalesce(sum(l.s), 0) AS s, coalesce(sum(l.e), 0) AS e
  FROM candidates LEFT JOIN later l USING (campaign_id, app_id, {_SK}) GROUP BY grid_id
)
SELECT b.grid_id, b.min_cpa_ratio, b.max_smoothed_rate_ratio, b.min_imps, b.min_spend_share_pct, b.min_bad_day_share, b.n_segments,
  b.spend_saved_pct AS learned_saved_pct, b.event_loss_pct AS learned_loss_pct,
  coalesce(50.0 * h.s / NULLIF(t.s, 0), 0) AS holdout_saved_pct, coalesce(50.0 * h.e / NULLIF(t.e, 0), 0) AS holdout_loss_pct,
  coalesce(50.0 * h.e / NULLIF(t.e, 0), 0) <= 5 AS feasible
FROM backtest b LEFT JOIN held h USING (grid_id) CROSS JOIN total t"""


def _history_run(start: str, end: str) -> str:
    """The scored segments of one two-week run over stored and newly built rollup rows."""
    rows = f"SELECT day, {_SK}, campaign_id, app_id, spend, goal_events, impressions, imp_devices"
    source = f"SELECT * FROM ({rows} FROM rollup_batches UNION ALL {rows} FROM built) WHERE day BETWEEN '{start}' AND '{end}'"
    return f"(WITH {_analysis_ctes(source, _STORED_KEYS).strip()} SELECT DATE '{start}' AS run_start, * FROM scored)"


_HISTORY_DATES = [("2026-02-02", "2026-02-15"), ("2026-02-09", "2026-02-22"), ("2026-02-16", "2026-03-01"), ("2026-02-23", "2026-03-08"), ("2026-03-02", "2026-03-15")]
ROLLING_EXPERIMENT_HISTORY_SQL = f"""WITH RECURSIVE built AS ({ROLLUP_CPA_COUNTRY_SOURCE_INSTL_SQL}),
runs AS ({" UNION ALL ".join(_history_run(*dates) for dates in _HISTORY_DATES)}),
counted AS (
  SELECT *, CAST(robust_underperf AS INTEGER) AS n, false AS was FROM runs WHERE run_start = DATE '2026-02-02'
  UNION ALL
  SELECT r.*, CASE WHEN r.robust_underperf THEN 1 + coalesce(c.n, 0) ELSE 0 END, coalesce(c.n, 0) > 0
  FROM (SELECT DISTINCT run_start FROM counted) last JOIN runs r ON r.run_start = last.run_start + 7
  LEFT JOIN counted c USING (campaign_id, app_id, {_SK})
)
SELECT run_start, campaign_id, app_id, {_SK}, attr_spend, attr_evs, cpa_ratio, robust_underperf, n AS runs_flagged,
  CASE WHEN n = 1 THEN 'new' WHEN n > 1 THEN 'continued' WHEN was THEN 'recovered' ELSE 'none' END AS change
FROM counted"""


JOB_SQL: dict[str, str] = {
    "paid_rows": PAID_ROWS_SQL,
    "removed_campaigns": REMOVED_CAMPAIGNS_SQL,
    "campaign_segment_counts": CAMPAIGN_SEGMENT_COUNTS_SQL,
    "campaign_baseline": CAMPAIGN_BASELINE_SQL,
    "segment_totals": SEGMENT_TOTALS_SQL,
    "segment_efficiency": SEGMENT_EFFICIENCY_SQL,
    "campaign_day_rates": CAMPAIGN_DAY_RATES_SQL,
    "segment_day_flags": SEGMENT_DAY_FLAGS_SQL,
    "segment_consistency": SEGMENT_CONSISTENCY_SQL,
    "segments_scored": SEGMENTS_SCORED_SQL,
    "flagged_segments": FLAGGED_SEGMENTS_SQL,
    "cut_sizing": CUT_SIZING_SQL,
    "segment_cut_projection": SEGMENT_CUT_PROJECTION_SQL,
    "evidence_text": EVIDENCE_TEXT_SQL,
    "experiment_segments": EXPERIMENT_SEGMENTS_SQL,
    "segment_values": SEGMENT_VALUES_SQL,
    "experiment_campaigns": EXPERIMENT_CAMPAIGNS_SQL,
    "paid_rows_flagged": PAID_ROWS_FLAGGED_SQL,
    "weekly_summary": WEEKLY_SUMMARY_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "threshold_grid": THRESHOLD_GRID_SQL,
    "threshold_candidates": THRESHOLD_CANDIDATES_SQL,
    "threshold_backtest": THRESHOLD_BACKTEST_SQL,
    "recommended_thresholds": RECOMMENDED_THRESHOLDS_SQL,
    "worst_campaign_drilldown": WORST_CAMPAIGN_DRILLDOWN_SQL,
    "top_segments_per_campaign": TOP_SEGMENTS_PER_CAMPAIGN_SQL,
    "share_scatter_data": SHARE_SCATTER_DATA_SQL,
    "stored_rollup_reload": STORED_ROLLUP_RELOAD_SQL,
    "stored_rollup_validation": STORED_ROLLUP_VALIDATION_SQL,
    "campaign_scan": CAMPAIGN_SCAN_SQL,
    "goal_weights": GOAL_WEIGHTS_SQL,
    "goal_list_validation": GOAL_LIST_VALIDATION_SQL,
    "attribution_calendar": ATTRIBUTION_CALENDAR_SQL,
    "impression_segments": IMPRESSION_SEGMENTS_SQL,
    "weighted_conversions": WEIGHTED_CONVERSIONS_SQL,
    "install_counts": INSTALL_COUNTS_SQL,
    "attributed_impressions": ATTRIBUTED_IMPRESSIONS_SQL,
    "unattributed_conversions": UNATTRIBUTED_CONVERSIONS_SQL,
    "unattributed_installs": UNATTRIBUTED_INSTALLS_SQL,
    "rollup_cpa_source": ROLLUP_CPA_SOURCE_SQL,
    "rollup_cpi_source": ROLLUP_CPI_SOURCE_SQL,
    "rollup_cpa_country_source_instl": ROLLUP_CPA_COUNTRY_SOURCE_INSTL_SQL,
    "rollup_cpi_country_source_instl": ROLLUP_CPI_COUNTRY_SOURCE_INSTL_SQL,
    "rollup_cpa_country_wait": ROLLUP_CPA_COUNTRY_WAIT_SQL,
    "rollup_cpa_skippable_rewarded": ROLLUP_CPA_SKIPPABLE_REWARDED_SQL,
    "rollup_cpa_geo_device": ROLLUP_CPA_GEO_DEVICE_SQL,
    "rollup_cpa_all_dimensions": ROLLUP_CPA_ALL_DIMENSIONS_SQL,
    "rollup_cpa_shard": ROLLUP_CPA_SHARD_SQL,
    "segments_scored_cpi_source": SEGMENTS_SCORED_CPI_SOURCE_SQL,
    "stream_weighted_conversions": WEIGHTED_CONVERSIONS_SQL,
    "stream_install_counts": INSTALL_COUNTS_SQL,
    "stream_rollup_cpa_source": ROLLUP_CPA_SOURCE_SQL,
    "rollup_cpa_daily_batches": ROLLUP_CPA_DAILY_BATCHES_SQL,
    "rollup_batch_order": ROLLUP_BATCH_ORDER_SQL,
    "proposal_table": PROPOSAL_TABLE_SQL,
    "findings_row": FINDINGS_ROW_SQL,
    "experiment_run_cpa_source": EXPERIMENT_RUN_CPA_SOURCE_SQL,
    "experiment_run_cpi_country_source_instl": EXPERIMENT_RUN_CPI_COUNTRY_SOURCE_INSTL_SQL,
    "experiment_run_cpa_country_wait": EXPERIMENT_RUN_CPA_COUNTRY_WAIT_SQL,
    "experiment_run_from_stored_rollup": EXPERIMENT_SEGMENTS_SQL,
    "experiment_run_cpi_source": EXPERIMENT_RUN_CPI_SOURCE_SQL,
    "stream_rollup_cpi_source": ROLLUP_CPI_SOURCE_SQL,
    "rollup_store_resume": ROLLUP_STORE_RESUME_SQL,
    "rollup_late_refresh": ROLLUP_LATE_REFRESH_SQL,
    "run_provenance": RUN_PROVENANCE_SQL,
    "attribution_buffer_sweep": ATTRIBUTION_BUFFER_SWEEP_SQL,
    "dimension_comparison": DIMENSION_COMPARISON_SQL,
    "combined_dimension_cuts": COMBINED_DIMENSION_CUTS_SQL,
    "segment_budget_plan": SEGMENT_BUDGET_PLAN_SQL,
    "threshold_holdout_backtest": THRESHOLD_HOLDOUT_BACKTEST_SQL,
    "rolling_experiment_history": ROLLING_EXPERIMENT_HISTORY_SQL,
}
